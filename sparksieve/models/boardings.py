"""Forecast passenger boardings from a stop's line and time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksieve.functions.times import utc_date, utc_hour
from sparksieve.operators.relational import join_null_safe
from sparksieve.storage.scratch import save, write_parquet

# Grouping keys for each effect, in fitting order.
_EFFECTS = {
    "overall": ["all_stops"],
    "line": ["line_code"],
    "day_type": ["is_weekend"],
    "hour": ["hour"],
    "detail": ["line_code", "is_weekend", "hour"],
}
# Pseudo-count that shrinks each effect towards zero, equivalent to this many extra stops with zero residual.
_PRIOR_STOPS = 3


def _with_calendar_features(stops: DataFrame) -> DataFrame:
    is_weekend = F.weekday(utc_date("stop_time")) >= 5
    return stops.withColumns(
        {
            "all_stops": F.col("stop_time").isNotNull(),
            "is_weekend": is_weekend,
            "hour": utc_hour("stop_time"),
        }
    )


@dataclass(frozen=True)
class BoardingModel:
    """Multiplicative model of boardings with line, day type and hour effects (times in UTC).

    Effects are mean residuals of ``ln(1 + passenger_on)``, so predictions are close to the median and
    robust to outliers. Each effect is a table fitted by aggregation and applied with a join. Lines not
    seen in training get a zero effect.
    """

    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, stops: DataFrame, path: str) -> "BoardingModel":
        """Fit the model with a single scan of ``stops`` and save it to a new path."""
        groups = _with_calendar_features(stops).groupBy(
            "all_stops", *_EFFECTS["detail"]
        )
        groups = save(
            groups.agg(
                F.count("*").alias("stops"),
                F.avg(F.log1p("passenger_on")).alias("residual"),
            )
        )
        effect = F.sum(F.col("stops") * F.col("residual")) / (
            F.sum("stops") + _PRIOR_STOPS
        )
        effects = {}
        for name, keys in _EFFECTS.items():
            effects[name] = write_parquet(
                groups.groupBy(*keys).agg(effect.alias("effect")), f"{path}/{name}"
            )
            groups = join_null_safe(groups, effects[name], keys)
            groups = groups.withColumn(
                "residual", F.col("residual") - F.col("effect")
            ).drop("effect")
        return cls(effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoardingModel":
        """Load a saved model."""
        return cls({name: spark.read.parquet(f"{path}/{name}") for name in _EFFECTS})

    def predict(self, stops: DataFrame) -> DataFrame:
        """Add ``predicted_on`` to stops, using only their ``line_code`` and ``stop_time``."""
        scored = _with_calendar_features(stops).withColumn("_level", F.lit(0.0))
        for name, keys in _EFFECTS.items():
            scored = join_null_safe(scored, self.effects[name], keys, "left")
            scored = scored.withColumn(
                "_level", F.col("_level") + F.coalesce("effect", F.lit(0.0))
            ).drop("effect")
        return scored.select(
            *stops.columns,
            F.greatest(F.expm1("_level"), F.lit(0.0)).alias("predicted_on"),
        )
