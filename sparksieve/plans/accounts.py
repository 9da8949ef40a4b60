"""Queries on persons and logins, including multi-account detection.

Strings, including IP addresses, are compared exactly. Both tables may contain duplicates, and a login may have
nulls in any column or reference a deleted account. An IP with more than 20 accounts is treated as a public gateway.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksieve.jobs.summaries import ACCOUNTS_PER_ADDRESS, summarise_logins
from sparksieve.models import multi_account, takeovers
from sparksieve.models.address_clusters import cluster_addresses
from sparksieve.models.login_habits import score_logins
from sparksieve.operators import addresses, identity, timeline
from sparksieve.operators.ordering import sort_with_rank
from sparksieve.operators.relational import count_by, find_shared_keys, filter_not_null
from sparksieve.operators.similarity import find_similar_sets
from sparksieve.operators.sketches import distinct_estimate, find_heavy_hitters
from sparksieve.plans.workspace import Workspace
from sparksieve.sources.tables import load_table, stream_table
from sparksieve.storage.scratch import save, save_with_metric
from sparksieve.streaming import logins as login_streams
from sparksieve.streaming.sessions import SESSIONS, track_shared_sessions

# Account and login labels reviewed at or after these cutoffs are held out as the classifiers' test sets.
TEST_PERIOD_START = datetime(2025, 3, 24, tzinfo=timezone.utc)
LOGIN_TEST_PERIOD_START = datetime(2025, 4, 5, tzinfo=timezone.utc)


def _load_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "persons")


def _load_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "logins")


def _split_name(is_train: Column) -> Column:
    return (
        F.when(is_train, "train")
        .when(~is_train, "test")
        .otherwise("unreviewed")
        .alias("split_name")
    )


def persons_with_street_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the person rows with a non-null street number."""
    return filter_not_null(_load_persons(spark, tables_dir), "street_number")


def gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count person rows with a street number by gender, treating null as its own group."""
    return count_by(
        persons_with_street_number(spark, tables_dir), "gender", name="person_count"
    )


def city_gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count person rows with a street number by city and gender, including nulls in either key."""
    return count_by(
        persons_with_street_number(spark, tables_dir),
        "city",
        "gender",
        name="person_count",
    )


def sorted_name_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort persons with a street number by last and first name, nulls first. Equal names share a rank."""
    names = persons_with_street_number(spark, tables_dir).select(
        "last_name", "first_name", "gender"
    )
    return sort_with_rank(names, ["last_name", "first_name"], "sort_rank")


def login_user_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner-join logins to persons and return each login's IP and user name, without deduplication."""
    return addresses.logins_with_user_names(
        _load_logins(spark, tables_dir), _load_persons(spark, tables_dir)
    )


def distinct_ip_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct (IP, account) pairs, including nulls in either column."""
    return _load_logins(spark, tables_dir).select("ip", "person_id").distinct()


def shared_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find IPs used by more than one account and count their accounts, treating null as a distinct value."""
    return find_shared_keys(
        _load_logins(spark, tables_dir), "ip", "person_id"
    ).withColumnRenamed("members", "account_count")


def shared_ip_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report potential multi-account use: every login from a shared IP with its user name, sorted by IP.

    Anonymous logins and logins of deleted accounts count toward an IP being shared, but are not listed.
    """
    return addresses.multi_account_report(
        _load_logins(spark, tables_dir), _load_persons(spark, tables_dir)
    )


def duplicate_person_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect duplicate registrations using a fingerprint of name and postal address.

    Each ID is returned with the count and minimum of the IDs that share its fingerprint.
    """
    duplicates = identity.find_duplicate_registrations(_load_persons(spark, tables_dir))
    return duplicates.select("id", "fingerprint", "account_count", "first_id")


def account_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile persons and logins per account to report unused accounts, deleted accounts and shared IP usage."""
    return addresses.summarize_account_exposure(
        _load_logins(spark, tables_dir), _load_persons(spark, tables_dir)
    )


def account_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the account pairs that share non-gateway IPs, which suggests a common owner."""
    return addresses.find_pairs_sharing_private_ips(_load_logins(spark, tables_dir))


def account_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find logins that directly follow a different account's login on the same IP within five minutes."""
    return timeline.find_account_switches(_load_logins(spark, tables_dir))


def signup_ip_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the other accounts that signed up or logged in from each account's sign-up IP."""
    return addresses.signup_address_reuse(
        _load_logins(spark, tables_dir), _load_persons(spark, tables_dir)
    )


def shared_ips_rolling_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the UTC days on which an IP had been used by multiple accounts within the trailing week.

    This excludes IPs that were simply reassigned to another user later.
    """
    rolling_counts = timeline.count_rolling_accounts(
        _load_logins(spark, tables_dir), days=7
    )
    return rolling_counts.withColumnRenamed("window_accounts", "week_accounts")


def account_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group accounts into rings: connected components linked by shared non-gateway IPs."""
    return identity.find_account_rings(
        _load_logins(spark, tables_dir), _load_persons(spark, tables_dir)
    )


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve accounts to owners by transitively matching on email or on name and postal address."""
    return identity.resolve_owners(_load_persons(spark, tables_dir))


def approx_persons_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the distinct accounts per IP from a stored sketch that supports incremental updates."""
    store = Workspace(spark).store
    summarise_logins(store, _load_logins(spark, tables_dir))
    estimates = store.read(ACCOUNTS_PER_ADDRESS).select(
        "ip", "row_count", distinct_estimate()
    )
    return estimates.toDF("ip", "login_count", "approx_accounts")


def approx_heavy_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect gateways in bounded memory: return all IPs with at least 0.2% of logins and none below 0.1%."""
    return find_heavy_hitters(_load_logins(spark, tables_dir), "ip", share=0.002).toDF(
        "ip", "approx_logins"
    )


def approx_similar_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find account pairs whose IP sets, including gateways, have a Jaccard similarity of at least 0.6.

    Accounts with fewer than three IPs provide too little signal and are excluded. There are no false negatives.
    """
    ip_accounts = addresses.distinct_ip_accounts(_load_logins(spark, tables_dir))
    return find_similar_sets(ip_accounts, "person_id", "ip", threshold=0.6, min_size=3)


def multi_account_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a multi-account classifier on moderator labels and score every account.

    Labels from ``TEST_PERIOD_START`` onward are held out for evaluation and do not affect the scores.
    """
    persons = _load_persons(spark, tables_dir)
    reviews = load_table(spark, tables_dir, "account_reviews")
    is_train = F.col("reviewed_at") < TEST_PERIOD_START
    accounts = (
        persons.selectExpr("id AS person_id")
        .distinct()
        .join(reviews, "person_id", "full")
    )
    accounts = accounts.select(
        "person_id",
        _split_name(is_train),
        F.when(is_train, F.col("multi_account")).alias("multi_account"),
    )
    accounts = multi_account.account_features(
        accounts, persons, _load_logins(spark, tables_dir)
    )
    accounts, label_count = save_with_metric(accounts, F.count("multi_account"))
    if not label_count:
        return accounts.select("person_id", "split_name", F.lit(0.5).alias("score"))
    model = multi_account.train(
        filter_not_null(accounts, "multi_account"), Workspace(spark).path("model")
    )
    return multi_account.score(model, accounts.drop("multi_account"))


def ip_usage_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster IPs by logins, accounts and active days into four groups, such as homes and gateways."""
    return cluster_addresses(
        save(addresses.address_usage(_load_logins(spark, tables_dir)))
    )


def login_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each login by how unusual its IP and hour are for its account, to detect account takeovers."""
    return score_logins(
        _load_logins(spark, tables_dir), _load_persons(spark, tables_dir)
    )


def login_takeover_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train an account takeover classifier on earlier review labels and score each recent login once.

    Labels from ``LOGIN_TEST_PERIOD_START`` onward are held out and do not affect the scores. Unless the
    training labels include both classes, training is skipped and all scores are 0.5.
    """
    recent = load_table(spark, tables_dir, "recent_logins")
    reviews = load_table(spark, tables_dir, "login_reviews")
    logins = takeovers.login_features(
        recent, _load_logins(spark, tables_dir), _load_persons(spark, tables_dir)
    )
    is_train = F.col("reviewed_at") < LOGIN_TEST_PERIOD_START
    logins = logins.join(reviews, "login_id", "left").select(
        "login_id",
        _split_name(is_train),
        "features",
        F.when(is_train, F.col("takeover")).alias("takeover"),
    )
    logins, has_both_classes = save_with_metric(
        logins, F.min("takeover") != F.max("takeover")
    )
    if not has_both_classes:
        return logins.select("login_id", "split_name", F.lit(0.5).alias("score"))
    model = takeovers.train(
        filter_not_null(logins, "takeover"), Workspace(spark).path("model")
    )
    return takeovers.score(model, logins.drop("takeover"))


def stream_shared_ip_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create an alert when a second account logs in from an IP, update it as logins arrive, and return the alerts."""
    workspace = Workspace(spark)
    logins = stream_table(spark, tables_dir, "logins")
    login_streams.alert_on_shared_addresses(
        logins, workspace.store, workspace.schedule()
    ).awaitTermination()
    return workspace.store.read(login_streams.ALERTS).drop("used_since")


def stream_new_ip_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream logins to track the login count and first-seen time per account and IP, excluding its sign-up IP."""
    workspace = Workspace(spark)
    logins = stream_table(spark, tables_dir, "logins")
    persons = _load_persons(spark, tables_dir)
    login_streams.track_other_addresses(
        logins, persons, workspace.store, workspace.schedule()
    ).awaitTermination()
    return workspace.store.read(login_streams.OTHER_ADDRESSES)


def stream_ip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize logins by IP with a 30-minute inactivity gap and return the sessions with multiple accounts."""
    workspace = Workspace(spark)
    logins = stream_table(spark, tables_dir, "logins")
    track_shared_sessions(
        logins, workspace.store, workspace.schedule()
    ).awaitTermination()
    return workspace.store.read(SESSIONS)
