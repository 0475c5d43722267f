"""Total demand over a coming period, with its own interval.

Daily intervals cannot be added up: the noise of single days partly cancels,
while a change of trend carries on into every later day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, ModelConfig
from demandcast.functions.scoring import UNCERTAINTY_RATE, additive, with_point_forecast, with_seasonality, with_trend
from demandcast.schemas import KEYS


def total_demand(models: DataFrame, periods: int = 90, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per model: the sum of its forecasts for the ``periods`` days after its history.

    ``models`` are scorable models, one per series. Two days ``a <= b`` (as shares
    of the history span past its end) with seasonal factors ``w`` have the trend
    covariance ``S*lam^2 * w_a*w_b * a^2*(3b - a)/3``. Its sum over all pairs needs
    only running sums of ``w*a^2`` and ``w*a^3``, so no pairs of days are made.
    """
    days = models.withColumn("_i", F.explode(F.sequence(F.lit(1), F.lit(periods)))).withColumn("ds", F.date_add("end_ds", F.col("_i")))
    scored = with_point_forecast(with_seasonality(with_trend(days), config=config), config)
    w, h = F.when(additive(days, config), 1.0).otherwise(1 + F.col("_s")), F.col("_i") / F.datediff("end_ds", "start_ds")
    before = Window.partitionBy(*KEYS).orderBy("_i").rowsBetween(Window.unboundedPreceding, -1)
    squares, cubes = (F.coalesce(F.sum(w * F.pow(h, F.lit(n))).over(before), F.lit(0.0)) for n in (2, 3))
    # twice the pairs with earlier days, and the day with itself
    shared = 2 * w * (3 * h * squares - cubes) + 2 * w * w * F.pow(h, F.lit(3))
    sums = (
        scored.withColumn("_shared", shared)
        .groupBy(*KEYS)
        .agg(
            F.first("model_id").alias("model_id"),
            F.min("ds").alias("from_ds"),
            F.max("ds").alias("to_ds"),
            F.sum("yhat").alias("total_yhat"),
            F.first(F.col("y_scale")).alias("_scale"),
            (periods * F.first(F.col("sigma") * F.col("sigma")) + F.first(UNCERTAINTY_RATE) / 2 * F.sum("_shared")).alias("_var"),
        )
    )
    half = F.lit(config.z) * F.col("_scale") * F.sqrt("_var")
    return sums.select(
        *KEYS,
        "model_id",
        "from_ds",
        "to_ds",
        "total_yhat",
        (F.col("total_yhat") - half).alias("total_lower"),
        (F.col("total_yhat") + half).alias("total_upper"),
    )
