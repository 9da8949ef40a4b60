"""Merge lawsuits into the company register and lawsuit tables, resolving company names to numeric IDs."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparksieve.graph.edges import join_vertex_values, get_vertex_ids
from sparksieve.graph.property_graph import edges_from_json
from sparksieve.operators.relational import first_per_key
from sparksieve.schemas import COMPANY, LONG, SUIT
from sparksieve.storage.scratch import save, save_with_count, save_with_metric
from sparksieve.storage.store import Store, Table

COMPANY_REGISTER = Table("companies", COMPANY)
LAWSUITS = Table("suits", StructType([*SUIT, StructField("line_id", LONG)]))


def init_register(store: Store, companies: DataFrame, lawsuits: DataFrame) -> None:
    """Overwrite ``COMPANY_REGISTER`` and ``LAWSUITS`` with the given DataFrames."""
    with store.commit() as commit:
        commit.replace(COMPANY_REGISTER, companies)
        commit.replace(LAWSUITS, lawsuits.to(LAWSUITS.schema))


def _assign_unused_ids(
    names: DataFrame, name_count: int, used_ids: DataFrame
) -> DataFrame:
    """Assign each ``company_name`` a unique ``company_id`` that is not in ``used_ids``.

    IDs are hashes of the names, which avoids a global sequence and cannot overflow the ID range.
    On a hash collision, the name is rehashed with a different seed.
    """
    assignments = []
    for attempt in count():
        candidates = names.withColumn(
            "company_id",
            F.shiftrightunsigned(F.xxhash64(F.lit(attempt), "company_name"), 1),
        )
        assigned = first_per_key(candidates, ["company_id"], "company_name").join(
            used_ids, "company_id", "left_anti"
        )
        assigned, assigned_count = save_with_count(assigned)
        assignments.append(assigned)
        name_count -= assigned_count
        if not name_count:
            return reduce(DataFrame.union, assignments)
        names = names.join(assigned, "company_name", "left_anti")
        used_ids = used_ids.union(assigned.select("company_id"))


def merge_lawsuit_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Register the new company names in JSON edges (``schemas.SUIT_LINE``) and append the edges as lawsuits.

    Returns each ``company_name`` with its ``registered_id`` before the merge (the smallest if it had several)
    and its ``vertex_id`` after it. Lawsuits store their ``line_id``, which makes the merge idempotent.
    """
    register = store.read(COMPANY_REGISTER)
    lawsuits = store.read(LAWSUITS)
    edges = save(edges_from_json(lines, "raw_line"))
    registered = register.groupBy("company_name").agg(
        F.min("company_id").alias("registered_id")
    )
    is_new = F.col("registered_id").isNull()
    names = (
        get_vertex_ids(edges)
        .toDF("company_name")
        .join(registered, "company_name", "left")
    )
    names, new_count = save_with_metric(names, F.count_if(is_new))

    used_ids = (
        register.select("company_id")
        .union(lawsuits.selectExpr("explode(array(src_id, dst_id))"))
        .distinct()
    )
    new_companies = _assign_unused_ids(
        names.filter(is_new).select("company_name"), new_count, used_ids
    )
    id_mapping = names.filter(~is_new).selectExpr("*", "registered_id AS vertex_id")
    id_mapping = id_mapping.union(
        new_companies.selectExpr("company_name", "bigint(NULL)", "company_id")
    )

    new_edges = edges.join(lawsuits, "line_id", "left_anti")
    new_lawsuits = join_vertex_values(
        new_edges, id_mapping.drop("registered_id")
    ).selectExpr(
        "src_value AS src_id", "dst_value AS dst_id", "type AS kind", "line_id"
    )
    with store.commit() as commit:
        commit.append(COMPANY_REGISTER, new_companies.to(COMPANY_REGISTER.schema))
        commit.append(LAWSUITS, new_lawsuits.to(LAWSUITS.schema))
    return id_mapping
