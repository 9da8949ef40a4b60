"""Account history as a slowly changing dimension (SCD Type 2), for point-in-time joins with events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparksieve.jobs.quarantine import REJECTED_RECORDS, rejected_records
from sparksieve.operators.relational import first_per_key, filter_not_null
from sparksieve.schemas import LONG, PERSON, PERSON_EXPORT, TIMESTAMP, nullable_struct
from sparksieve.sources.csv_reader import read_typed_csv
from sparksieve.sources.files import FileSource
from sparksieve.storage.store import Store, Table

PERSON_HISTORY = Table(
    "person_history",
    StructType(
        [
            *PERSON,
            *nullable_struct(version_no=LONG, valid_from=TIMESTAMP, valid_to=TIMESTAMP),
        ]
    ),
)


def _build_scd2_versions(snapshots: DataFrame) -> DataFrame:
    """Keep the last snapshot per ID and landing time, and start a new version only when a field changes."""
    window = Window.partitionBy("id").orderBy("valid_from")
    person_struct = F.struct(*PERSON.names)
    latest = first_per_key(
        snapshots, ["id", "valid_from"], F.desc("_file_path"), F.desc("_position")
    )
    changes = latest.withColumn(
        "is_repeat", F.lag(person_struct).over(window).eqNullSafe(person_struct)
    ).filter("NOT is_repeat")
    return changes.withColumns(
        {
            "version_no": F.row_number().over(window),
            "valid_to": F.lead("valid_from").over(window),
        }
    )


def build_person_history(store: Store, persons: DataFrame, exports: FileSource) -> None:
    """Rebuild ``PERSON_HISTORY`` from the initial ``persons`` snapshot and the valid rows of all ``exports``.

    A version is valid from its file's landing time (inclusive) to the next version's (exclusive); rows from
    ``persons`` have no lower bound. Invalid rows overwrite ``REJECTED_RECORDS``, so the rebuild is idempotent.
    """
    with read_typed_csv(exports, PERSON_EXPORT) as load, store.commit() as commit:
        updates = load.success_with("_landed_at", "_file_path", "_position")
        updates = updates.withColumnsRenamed(
            {"password": "password_hash", "_landed_at": "valid_from"}
        )
        commit.replace(
            PERSON_HISTORY,
            _build_scd2_versions(
                updates.unionByName(persons, allowMissingColumns=True)
            ),
        )
        commit.replace(REJECTED_RECORDS, rejected_records(load))


def count_logins_per_version(history: DataFrame, logins: DataFrame) -> DataFrame:
    """Add ``login_count`` (including duplicates) and ``ip_count`` (distinct IPs) for each version's validity period."""
    version_key = ["id", "version_no"]
    timestamped_logins = filter_not_null(logins, "login_time").withColumnRenamed(
        "person_id", "id"
    )
    in_period = "(login_time < valid_from OR login_time >= valid_to) IS NOT TRUE"
    matched_logins = timestamped_logins.join(
        history.select(*version_key, "valid_from", "valid_to"), "id"
    ).filter(in_period)
    counts = matched_logins.groupBy(*version_key).agg(
        F.count("*").alias("login_count"), F.count_distinct("ip").alias("ip_count")
    )
    return history.join(counts, version_key, "left").fillna(
        0, ["login_count", "ip_count"]
    )
