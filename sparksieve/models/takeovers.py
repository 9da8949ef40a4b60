"""Account takeover detection for recent logins, trained on moderator labels.

Legitimate owners travel, so an unusual IP or hour is a weak signal on its own. A random forest combines these with
the account's usual IP diversity and with other activity from that IP. All features are aggregated per account,
network or IP before they are joined to the logins, so a gateway or bot contributes a single row to each join.
"""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksieve.functions.times import utc_hour
from sparksieve.models.login_habits import count_logins_by_hour, hour_likelihood
from sparksieve.operators.relational import join_null_safe, count_by, filter_not_null
from sparksieve.operators.timeline import filter_complete_logins
from sparksieve.storage.scratch import save
from sparksieve.storage.sizing import choose_partition_count

_FEATURES = [
    "logins",
    "addresses / logins",
    "if(ip IS NULL, NULL, nvl(visits, 0))",
    "nvl(network_visits, 0)",
    "ip = first_ip",
    "hour",
    "hour_likelihood",
    "nvl(earlier_accounts, 0)",
    "nvl(network_accounts, 0)",
    "new_accounts",
    "recent_visits",
]
_MISSING_VALUE = -1


def _with_network_prefix(logins: DataFrame) -> DataFrame:
    """Add ``network``: the IP without its last group, usually the only part that changes when an ISP reassigns it."""
    return logins.withColumn("network", F.regexp_replace("ip", r"[.:][^.:]*$", ""))


def login_features(
    recent: DataFrame, history: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return ``login_id`` and ``features`` for each distinct login in ``recent``. Other login fields may be null.

    Some features are aggregated over ``recent`` itself, so use periods of equal length for training and scoring.
    """
    history = filter_complete_logins(history).withColumn("hour", utc_hour("login_time"))
    profiles, overall_counts = count_logins_by_hour(history)
    visits = save(
        _with_network_prefix(count_by(history, "person_id", "ip", name="visits"))
    )
    network_visits = visits.groupBy("person_id", "network").agg(
        F.sum("visits").alias("network_visits")
    )

    logins = save(
        _with_network_prefix(recent.distinct()).withColumn(
            "hour", utc_hour("login_time")
        )
    )
    recent_visits = count_by(
        filter_not_null(logins, "person_id", "ip"),
        "person_id",
        "ip",
        name="recent_visits",
    )
    recent_visits = save(
        recent_visits.join(visits.drop("network"), ["person_id", "ip"], "left")
    )
    account_stats = profiles.join(
        count_by(visits, "person_id", name="addresses"), "person_id"
    )
    account_stats = account_stats.join(
        persons.selectExpr("id AS person_id", "first_ip").distinct(),
        "person_id",
        "full",
    )
    ip_stats = recent_visits.groupBy("ip").agg(
        F.count_if(F.col("visits").isNull()).alias("new_accounts")
    )
    ip_stats = ip_stats.join(
        count_by(visits, "ip", name="earlier_accounts"), "ip", "left"
    )
    feature_tables = [
        (recent_visits, ["person_id", "ip"]),
        (network_visits, ["person_id", "network"]),
        (account_stats, ["person_id"]),
        (ip_stats, ["ip"]),
        (count_by(network_visits, "network", name="network_accounts"), ["network"]),
    ]
    for feature_table, join_keys in feature_tables:
        logins = join_null_safe(logins, feature_table, join_keys, "left")
    feature_sql = ", ".join(
        f"nvl(double({feature}), {_MISSING_VALUE})" for feature in _FEATURES
    )
    logins = logins.withColumn(
        "hour_likelihood", hour_likelihood(overall_counts, own_logins=0)
    )
    return logins.selectExpr("login_id", f"array({feature_sql}) AS features")


def train(
    labeled: DataFrame, path: str, seed: int = 0
) -> RandomForestClassificationModel:
    """Fit a random forest on ``features`` and the ``takeover`` label, save it to a new path and return it reloaded."""
    # Bootstrap sampling depends on row position, so training is reproducible only with a deterministic row order.
    labeled = labeled.repartition(
        choose_partition_count(labeled), "login_id"
    ).sortWithinPartitions("login_id")
    examples = labeled.select(
        array_to_vector("features").alias("features"),
        F.expr("double(takeover) AS label"),
    )
    RandomForestClassifier(
        numTrees=30, maxDepth=7, minInstancesPerNode=5, seed=seed
    ).fit(examples).save(path)
    return load(path)


def load(path: str) -> RandomForestClassificationModel:
    """Load a saved model."""
    return RandomForestClassificationModel.load(path)


def score(model: RandomForestClassificationModel, logins: DataFrame) -> DataFrame:
    """Replace ``features`` with a takeover ``score``.

    Unusual logins are reviewed more often, so the score is suitable for ranking but is not a calibrated probability.
    """
    scored = model.transform(logins.withColumn("features", array_to_vector("features")))
    return scored.select(
        *logins.drop("features").columns,
        vector_to_array("probability")[1].alias("score"),
    )
