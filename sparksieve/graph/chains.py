"""Resolving pointer chains to their terminal vertices, in a number of jobs logarithmic in chain length."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksieve.storage.scratch import save, save_with_metric


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Return the terminal vertex (``end``) and path ``length`` for each ``id`` in ``pointers``.

    ``pointers`` has two columns: a unique id and its successor. Ids that lead into a cycle are omitted.
    Each iteration doubles the distance covered by unresolved paths (pointer jumping). At least one path
    is resolved per iteration unless only cycles remain.
    """
    paths = save(
        pointers.toDF("id", "end").selectExpr("*", "1L AS length", "false AS done")
    )
    resolved_dfs = []
    while True:
        unresolved = paths.filter("NOT done")
        successors = reduce(DataFrame.union, resolved_dfs, unresolved).toDF(
            "end", "next_end", "next_length", "next_done"
        )
        extended = unresolved.join(successors, "end", "left").selectExpr(
            "id",
            "coalesce(next_end, end) AS end",
            "length + coalesce(next_length, 0) AS length",
            "coalesce(next_done, true) AS done",
        )
        paths, (resolved_count, unresolved_count) = save_with_metric(
            extended, F.expr("struct(count_if(done), count_if(NOT done))")
        )
        resolved_dfs.append(paths.filter("done"))
        if not resolved_count or not unresolved_count:
            return reduce(DataFrame.union, resolved_dfs).drop("done")
