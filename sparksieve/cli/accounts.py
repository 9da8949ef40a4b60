"""Commands for multi-account and account takeover detection."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from sparksieve.cli.command import (
    MODEL_ARG,
    OUTPUT_ARG,
    PATHS_ARG,
    SCHEDULE_ARGS,
    STORE_ARG,
    Argument,
    command,
    write_or_show,
    schedule_from_args,
)
from sparksieve.jobs.account_report import build_report_from_exports
from sparksieve.jobs.file_upserts import PERSONS, merge_person_exports, init_persons
from sparksieve.models import multi_account, takeovers
from sparksieve.schemas import LOGIN, LOGIN_REVIEW, PERSON, RECENT_LOGIN, REVIEW
from sparksieve.sources.files import FolderSource
from sparksieve.sources.tables import read_parquet, stream_parquet
from sparksieve.storage.scratch import save
from sparksieve.storage.store import Store
from sparksieve.streaming.logins import alert_on_shared_addresses, track_other_addresses
from sparksieve.streaming.sessions import track_shared_sessions

_PERSONS_ARG = Argument("persons", "the Parquet table of persons")
_LOGINS_ARG = Argument("logins", "the Parquet table of logins")
_RECENT_LOGINS_ARG = Argument("recent", "the Parquet table of the logins since then")


def _build_login_features(spark: SparkSession, args: Namespace) -> DataFrame:
    recent_logins = read_parquet(spark, args.recent, RECENT_LOGIN)
    login_history = read_parquet(spark, args.logins, LOGIN)
    return takeovers.login_features(
        recent_logins, login_history, read_parquet(spark, args.persons, PERSON)
    )


def _with_account_features(
    spark: SparkSession, args: Namespace, accounts: DataFrame
) -> DataFrame:
    persons = read_parquet(spark, args.persons, PERSON)
    logins = read_parquet(spark, args.logins, LOGIN)
    return multi_account.account_features(accounts, persons, logins)


@command(
    Argument("persons", "the CSV exports of persons"),
    Argument("logins", "those of logins"),
    STORE_ARG,
    OUTPUT_ARG,
)
def account_report(spark: SparkSession, args: Namespace) -> None:
    """Read CSV exports and report logins from addresses shared by multiple accounts."""
    persons = FolderSource(spark, args.persons)
    logins = FolderSource(spark, args.logins)
    write_or_show(
        build_report_from_exports(persons, logins, Store(spark, args.store)), args
    )


@command(
    PATHS_ARG,
    STORE_ARG,
    Argument("--start", "a Parquet table of persons for a new store to start from"),
    OUTPUT_ARG,
)
def merge_persons(spark: SparkSession, args: Namespace) -> None:
    """Upsert CSV exports into persons, and list the ids that were inserted or updated."""
    store = Store(spark, args.store)
    if args.start and not store.has_table(PERSONS):
        init_persons(store, read_parquet(spark, args.start, PERSON))
    merged = merge_person_exports(store, FolderSource(spark, *args.paths))
    write_or_show(merged.filter("outcome != 'unchanged'").select("id", "outcome"), args)


@command(_LOGINS_ARG, STORE_ARG, *SCHEDULE_ARGS)
def track_alerts(spark: SparkSession, args: Namespace) -> None:
    """Maintain the alerts table, with one row per login address shared by multiple accounts."""
    logins = stream_parquet(spark, args.logins, LOGIN)
    alert_on_shared_addresses(
        logins, Store(spark, args.store), schedule_from_args(args)
    ).awaitTermination()


@command(_PERSONS_ARG, _LOGINS_ARG, STORE_ARG, *SCHEDULE_ARGS)
def track_addresses(spark: SparkSession, args: Namespace) -> None:
    """Track each account's use of non-signup addresses in the other_addresses table."""
    logins = stream_parquet(spark, args.logins, LOGIN)
    persons = read_parquet(spark, args.persons, PERSON)
    track_other_addresses(
        logins, persons, Store(spark, args.store), schedule_from_args(args)
    ).awaitTermination()


@command(_LOGINS_ARG, STORE_ARG, *SCHEDULE_ARGS)
def track_sessions(spark: SparkSession, args: Namespace) -> None:
    """Track sessions where multiple accounts used the same address in the shared_sessions table."""
    logins = stream_parquet(spark, args.logins, LOGIN)
    track_shared_sessions(
        logins, Store(spark, args.store), schedule_from_args(args)
    ).awaitTermination()


@command(
    _PERSONS_ARG,
    _LOGINS_ARG,
    Argument("reviews", "the Parquet table of moderators' verdicts"),
    MODEL_ARG,
)
def train_classifier(spark: SparkSession, args: Namespace) -> None:
    """Train the multi-account classifier on moderator-labeled accounts."""
    multi_account.train(
        save(
            _with_account_features(
                spark, args, read_parquet(spark, args.reviews, REVIEW)
            )
        ),
        args.model,
    )


@command(_PERSONS_ARG, _LOGINS_ARG, MODEL_ARG, OUTPUT_ARG)
def score_accounts(spark: SparkSession, args: Namespace) -> None:
    """Predict each person's probability of having multiple accounts using a trained model."""
    accounts = (
        read_parquet(spark, args.persons, PERSON)
        .selectExpr("id AS person_id")
        .distinct()
    )
    write_or_show(
        multi_account.score(
            multi_account.load(args.model),
            _with_account_features(spark, args, accounts),
        ),
        args,
    )


@command(
    _PERSONS_ARG,
    _LOGINS_ARG,
    _RECENT_LOGINS_ARG,
    Argument("reviews", "the Parquet table of verdicts on recent logins"),
    MODEL_ARG,
)
def train_takeovers(spark: SparkSession, args: Namespace) -> None:
    """Train the account takeover model on moderator-labeled recent logins."""
    reviews = read_parquet(spark, args.reviews, LOGIN_REVIEW)
    takeovers.train(
        save(_build_login_features(spark, args).join(reviews, "login_id")), args.model
    )


@command(_PERSONS_ARG, _LOGINS_ARG, _RECENT_LOGINS_ARG, MODEL_ARG, OUTPUT_ARG)
def score_takeovers(spark: SparkSession, args: Namespace) -> None:
    """Score each recent login for account takeover risk using a trained model."""
    write_or_show(
        takeovers.score(takeovers.load(args.model), _build_login_features(spark, args)),
        args,
    )
