"""Persistent HyperLogLog sketches of distinct counts, updated incrementally without rereading earlier loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DateType

from sparksieve.functions.times import utc_date
from sparksieve.operators.relational import filter_not_null
from sparksieve.operators.sketches import build_hll_sketches, merge_sketches
from sparksieve.schemas import BINARY, LONG, STRING, nullable_struct
from sparksieve.storage.store import Store, Table


def _define_sketch_table(name: str, key: str, key_type: DataType) -> Table:
    schema = nullable_struct(**{key: key_type}, row_count=LONG, sketch=BINARY)
    return Table(name, schema, (key,), partial(merge_sketches, keys=[key]))


ACCOUNTS_PER_ADDRESS = _define_sketch_table("accounts_per_address", "ip", STRING)
PAYLOADS_PER_DAY = _define_sketch_table("payloads_per_day", "arrival_day", DateType())


def summarise_logins(store: Store, logins: DataFrame) -> None:
    """Merge sketches of the distinct accounts per IP address into ``ACCOUNTS_PER_ADDRESS``."""
    with store.commit() as commit:
        commit.upsert(
            ACCOUNTS_PER_ADDRESS,
            build_hll_sketches(filter_not_null(logins, "ip"), ["ip"], "person_id"),
        )


def summarise_payloads(store: Store, messages: DataFrame) -> None:
    """Merge sketches of the distinct payloads per UTC arrival day into ``PAYLOADS_PER_DAY``."""
    dated_messages = messages.withColumn("arrival_day", utc_date("arrived_at"))
    with store.commit() as commit:
        commit.upsert(
            PAYLOADS_PER_DAY,
            build_hll_sketches(dated_messages, ["arrival_day"], "msg_value"),
        )
