"""Detect accounts of multi-account users with a classifier trained on moderator labels."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksieve.functions.text import concat_columns
from sparksieve.operators.addresses import MAX_PRIVATE_ACCOUNTS
from sparksieve.operators.identity import normalized_email
from sparksieve.operators.relational import filter_not_null, with_group_aggregates


def _registration_match_keys() -> dict[str, Column]:
    """Return match keys for the registration details that a user may reuse across accounts."""
    return {
        "same_email": normalized_email(),
        "same_password": F.col("password_hash"),
        "same_name": concat_columns("first_name", "last_name", sep="\t"),
        "same_home": concat_columns("city", "street", "street_number", sep="\t"),
        "same_signup_ip": F.col("first_ip"),
    }


def _registration_features(persons: DataFrame) -> DataFrame:
    """Flag each match key an account shares with a few others. High-frequency values are ignored as uninformative."""
    match_keys = _registration_match_keys()
    key_values = filter_not_null(persons, "id").select(
        F.col("id").alias("person_id"), F.posexplode(F.array(*match_keys.values()))
    )
    key_values = (
        key_values.filter("col != ''")
        .select("person_id", "pos", F.xxhash64("pos", "col").alias("clue"))
        .distinct()
    )
    keys_with_counts = with_group_aggregates(
        key_values, ["clue"], accounts=F.count("*")
    )
    return (
        keys_with_counts.filter(F.col("accounts").between(2, MAX_PRIVATE_ACCOUNTS))
        .groupBy("person_id")
        .agg(
            *[
                F.max((F.col("pos") == index).cast("double")).alias(name)
                for index, name in enumerate(match_keys)
            ]
        )
    )


def _login_features(logins: DataFrame) -> DataFrame:
    """Compute per-account features for login volume and overlap with other accounts on shared private IPs."""
    ip_usage = (
        filter_not_null(logins, "person_id", "ip")
        .groupBy("person_id", "ip")
        .agg(F.count("*").alias("own"))
    )
    ip_usage = with_group_aggregates(
        ip_usage, ["ip"], accounts=F.count("*"), total=F.sum("own")
    )
    is_private = F.col("accounts").between(2, MAX_PRIVATE_ACCOUNTS)
    matched_logins = F.least("own", F.col("total") - F.col("own"))
    return ip_usage.groupBy("person_id").agg(
        F.log1p(F.sum("own")).alias("logins"),
        F.log1p(F.count("*")).alias("addresses"),
        F.max(is_private.cast("double")).alias("shares_an_address"),
        F.log1p(F.count_if(is_private)).alias("shared_addresses"),
        F.log(F.max(F.when(is_private, F.col("accounts")))).alias("largest_household"),
        (F.sum(F.when(is_private, F.col("own"))) / F.sum("own")).alias(
            "shared_login_share"
        ),
        (F.sum(F.when(is_private, matched_logins)) / F.sum("own")).alias(
            "matched_login_share"
        ),
        (F.sum(F.when(F.col("accounts") == 1, F.col("own"))) / F.sum("own")).alias(
            "sole_login_share"
        ),
    )


def account_features(
    accounts: DataFrame, persons: DataFrame, logins: DataFrame
) -> DataFrame:
    """Add a ``features`` array for each ``person_id`` in ``accounts``. Missing feature values default to 0."""
    joined = accounts.join(_registration_features(persons), "person_id", "left")
    joined = joined.join(_login_features(logins), "person_id", "left")
    feature_cols = [
        F.coalesce(name, F.lit(0.0))
        for name in joined.columns
        if name not in accounts.columns
    ]
    return joined.select(*accounts.columns, F.array(*feature_cols).alias("features"))


def _with_feature_vector(accounts: DataFrame) -> DataFrame:
    return accounts.withColumn("features", array_to_vector("features"))


def train(labelled_accounts: DataFrame, path: str) -> LogisticRegressionModel:
    """Fit a model on accounts with ``features`` and a ``multi_account`` label, and save it to a new path.

    The returned model is reloaded to drop the training summary, which would otherwise be serialized with each task.
    """
    examples = _with_feature_vector(labelled_accounts).withColumn(
        "label", F.col("multi_account").cast("double")
    )
    LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(examples).save(path)
    return load(path)


def load(path: str) -> LogisticRegressionModel:
    """Load a saved model."""
    return LogisticRegressionModel.load(path)


def score(model: LogisticRegressionModel, accounts: DataFrame) -> DataFrame:
    """Replace ``features`` with ``score``, the probability that the account's owner has multiple accounts."""
    passthrough_cols = [name for name in accounts.columns if name != "features"]
    return model.transform(_with_feature_vector(accounts)).select(
        *passthrough_cols, vector_to_array("probability")[1].alias("score")
    )
