"""Cluster IP addresses by usage to distinguish one-off addresses, homes, offices and gateways."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksieve.operators.relational import join_null_safe, count_by
from sparksieve.storage.scratch import save_with_metric

USAGE_COLUMNS = ("login_count", "account_count", "day_count")


def _with_log_features(usage: DataFrame) -> DataFrame:
    return usage.withColumn(
        "features", array_to_vector(F.array(*[F.log1p(name) for name in USAGE_COLUMNS]))
    )


def _weighted_sum_of_squares(name: str) -> Column:
    """Return the weighted sum of squared deviations from the mean for one log-transformed column."""
    weight, value = F.col("weight"), F.log1p(name)
    return F.sum(weight * value**2) - F.sum(weight * value) ** 2 / F.sum(weight)


def cluster_addresses(
    usage: DataFrame,
    num_clusters: int = 4,
    max_unexplained_ratio: float = 0.2,
    max_runs: int = 10,
) -> DataFrame:
    """Add ``cluster_no`` to the output of ``address_usage`` using k-means on ``ln(1 + x)`` of the counts.

    Most addresses share the same few counts, so the model is fitted on distinct points weighted by frequency,
    which gives the same objective on far fewer rows. Tries up to ``max_runs`` random initializations and keeps the
    lowest-cost model, stopping once the fraction of unexplained variance is at most ``max_unexplained_ratio``.
    """
    points = count_by(usage, *USAGE_COLUMNS, name="weight")
    points, (num_points, total_sum_of_squares) = save_with_metric(
        points,
        F.struct(F.count("*"), sum(map(_weighted_sum_of_squares, USAGE_COLUMNS))),
    )
    if num_points <= num_clusters:
        # Assign each point its own cluster. Spark's k-means would fail on a single point.
        cluster_no = F.row_number().over(Window.orderBy(*USAGE_COLUMNS)) - 1
        return join_null_safe(
            usage,
            points.select(*USAGE_COLUMNS, cluster_no.alias("cluster_no")),
            USAGE_COLUMNS,
        )
    kmeans = KMeans(
        k=num_clusters,
        weightCol="weight",
        predictionCol="cluster_no",
        maxIter=30,
        tol=0.01,
    )
    models_by_cost = {}
    for seed in range(max_runs):
        # The default k-means|| initialization ignores weights and favours outliers, so alternate it with uniform random.
        model = (
            kmeans.setSeed(seed)
            .setInitMode("random" if seed % 2 else "k-means||")
            .fit(_with_log_features(points))
        )
        models_by_cost[model.summary.trainingCost] = model
        if min(models_by_cost) <= max_unexplained_ratio * total_sum_of_squares:
            break
    return (
        models_by_cost[min(models_by_cost)]
        .transform(_with_log_features(usage))
        .drop("features")
    )
