"""Build the report of accounts that share IP addresses from CSV exports of persons and logins."""

from pyspark.sql import DataFrame

from sparksieve.jobs.quarantine import REJECTED_RECORDS, rejected_records
from sparksieve.operators.addresses import multi_account_report
from sparksieve.schemas import (
    LOGIN_EXPORT,
    LONG,
    PERSON_EXPORT,
    STRING,
    nullable_struct,
)
from sparksieve.sources.csv_reader import read_typed_csv
from sparksieve.sources.files import FileSource
from sparksieve.storage.store import Store, Table

_ACCOUNTS = Table("accounts", nullable_struct(id=LONG, user_name=STRING))
_LOGINS = Table("logins", nullable_struct(person_id=LONG, ip=STRING))


def build_report_from_exports(
    person_files: FileSource, login_files: FileSource, store: Store
) -> DataFrame:
    """Return the ``multi_account_report`` for the rows that pass schema validation, ordered by IP address.

    Overwrites the tables in ``store`` with this run's rejected and valid rows, keeping only the valid rows'
    columns that the report needs.
    """
    with (
        read_typed_csv(person_files, PERSON_EXPORT) as persons,
        read_typed_csv(login_files, LOGIN_EXPORT) as logins,
        store.commit() as commit,
    ):
        commit.replace(
            REJECTED_RECORDS, rejected_records(persons).union(rejected_records(logins))
        )
        commit.replace(_ACCOUNTS, persons.success)
        commit.replace(_LOGINS, logins.success)
    return multi_account_report(store.read(_LOGINS), store.read(_ACCOUNTS))
