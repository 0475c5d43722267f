"""The forecast formula as Spark column expressions.

A model row holds ``start_ds``, ``end_ds``, ``y_scale``, ``k``, ``m``,
``sigma`` and the arrays ``changepoints``, ``delta``, ``beta_weekly`` and
``beta_yearly``. For a day ``ds``:

    t      = days(ds - start_ds) / days(end_ds - start_ds)
    u      = days since 1970-01-01
    g      = m + k*t + sum_j delta_j * max(t - changepoints_j, 0)
    s      = sum_n a_n*sin(2*pi*n*u/P) + b_n*cos(2*pi*n*u/P)
             over P = 7 (n = 1..3) and P = 365.25 (n = 1..10), coefficients
             stored a1, b1, a2, b2, ...; an empty array adds nothing
    yhat   = y_scale * g * (1 + s), or y_scale * (g + s) where seasonality is additive
    h      = max(t - 1, 0);  S = number of changepoints;  lam = mean |delta|
    var    = sigma^2 + (1 + s)^2 * 2*S*lam^2 * h^3 / 3, without (1 + s)^2 where seasonality is additive
    bounds = yhat -/+ z * y_scale * sqrt(var)

The second variance term is that of future trend changes arriving at the
historical rate with Laplace magnitudes of scale ``lam``, so the interval
needs no sampling and is repeatable. The Fourier terms are unrolled to the
fixed orders, which keeps them inside whole-stage code generation; only the
changepoint sum, whose length varies, uses an array fold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, ModelConfig


def trend_position(ds: Column) -> Column:
    """t: 0 at the first history day, 1 at the last; null when the span is empty."""
    span = F.datediff(F.col("end_ds"), F.col("start_ds"))
    return F.try_divide(F.datediff(ds, F.col("start_ds")).cast("double"), span.cast("double"))


def epoch_days(ds: Column) -> Column:
    return F.unix_date(ds).cast("double")


def trend(t: Column) -> Column:
    """Piecewise-linear trend g(t) in scaled units."""
    hinge = F.aggregate(
        F.zip_with(
            F.col("changepoints"),
            F.col("delta"),
            lambda c, d: d * F.greatest(t - c, F.lit(0.0)),
        ),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return F.col("m") + F.col("k") * t + hinge


def fourier(u: Column, coefficients: str, period: float, order: int) -> Column:
    """sum_{n=1..order} a_n sin(2 pi n u / P) + b_n cos(2 pi n u / P); missing coefficients count as 0."""
    total = F.lit(0.0)
    for n in range(1, order + 1):
        angle = F.lit(2.0 * math.pi * n) * u / F.lit(period)
        a = F.coalesce(F.get(F.col(coefficients), 2 * n - 2), F.lit(0.0))
        b = F.coalesce(F.get(F.col(coefficients), 2 * n - 1), F.lit(0.0))
        total = total + a * F.sin(angle) + b * F.cos(angle)
    return total


def weekly(u: Column, config: ModelConfig = DEFAULT_CONFIG) -> Column:
    return fourier(u, "beta_weekly", config.weekly_period, config.weekly_order)


def yearly(u: Column, config: ModelConfig = DEFAULT_CONFIG) -> Column:
    return fourier(u, "beta_yearly", config.yearly_period, config.yearly_order)


UNCERTAINTY_RATE = "_trend_change_rate"


def trend_change_rate() -> Column:
    """2*S*lam^2/3 of a model: S changepoints, lam = mean |delta| (0 without changepoints)."""
    n_cp = F.size(F.col("changepoints")).cast("double")
    abs_sum = F.aggregate(F.col("delta"), F.lit(0.0), lambda acc, d: acc + F.abs(d))
    lam = F.when(n_cp > 0, abs_sum / n_cp).otherwise(F.lit(0.0))
    return F.lit(2.0) * n_cp * lam * lam / F.lit(3.0)


def with_model_constants(models: DataFrame) -> DataFrame:
    """Add the per-model part of the interval once per model row, before models meet their days.

    Scoring then evaluates no array fold over ``delta`` per scored day.
    """
    return models.withColumn(UNCERTAINTY_RATE, trend_change_rate())


def trend_uncertainty(t: Column, rate: Column | None = None) -> Column:
    """2*S*lam^2*h^3/3: variance of future trend changes h = max(t - 1, 0) past the history."""
    h = F.greatest(t - F.lit(1.0), F.lit(0.0))
    return (trend_change_rate() if rate is None else rate) * h * h * h


def with_trend(df: DataFrame, ds: str = "ds") -> DataFrame:
    """Add ``_t`` (position in the history span) and ``_g``, the trend in scaled units."""
    return df.withColumn("_t", trend_position(F.col(ds))).withColumn("_g", trend(F.col("_t")))


def with_seasonality(df: DataFrame, ds: str = "ds", config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``_w`` and ``_yr``, the weekly and yearly relative effects, and their sum ``_s``."""
    u = epoch_days(F.col(ds))
    return (
        df.withColumn("_w", weekly(u, config))
        .withColumn("_yr", yearly(u, config))
        .withColumn("_s", F.col("_w") + F.col("_yr"))
    )


def additive(df: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> Column:
    """Whether a row's seasonality is additive: by its own ``seasonality_mode`` if it has one, else by the settings."""
    mode = F.lit(config.seasonality_mode)
    if "seasonality_mode" in df.columns:
        mode = F.coalesce("seasonality_mode", mode)
    return mode == "additive"


def with_point_forecast(df: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``yhat`` from the trend and the seasonal effects, with no clipping or rounding."""
    scale, g, s = F.col("y_scale"), F.col("_g"), F.col("_s")
    return df.withColumn("yhat", F.when(additive(df, config), scale * (g + s)).otherwise(scale * g * (F.lit(1.0) + s)))


def with_intervals(df: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``yhat_lower`` and ``yhat_upper``: noise plus future trend-change variance, normal quantile."""
    factor = F.when(additive(df, config), 1.0).otherwise(F.lit(1.0) + F.col("_s"))
    rate = F.col(UNCERTAINTY_RATE) if UNCERTAINTY_RATE in df.columns else None
    var = F.col("sigma") * F.col("sigma") + factor * factor * trend_uncertainty(F.col("_t"), rate)
    half = F.lit(config.z) * F.col("y_scale") * F.sqrt(var)
    return (
        df.withColumn("_half", half)
        .withColumn("yhat_lower", F.col("yhat") - F.col("_half"))
        .withColumn("yhat_upper", F.col("yhat") + F.col("_half"))
    )


def with_forecast(df: DataFrame, ds: str = "ds", config: ModelConfig = DEFAULT_CONFIG, components: bool = False) -> DataFrame:
    """Add ``yhat``, ``yhat_lower`` and ``yhat_upper`` (doubles) to rows carrying a model and a day.

    With ``components`` the trend (in data units), weekly and yearly parts
    are kept as ``trend``, ``weekly`` and ``yearly``.
    """
    out = with_intervals(with_point_forecast(with_seasonality(with_trend(df, ds), ds, config), config), config)
    if components:
        out = (
            out.withColumn("trend", F.col("y_scale") * F.col("_g"))
            .withColumn("weekly", F.col("_w"))
            .withColumn("yearly", F.col("_yr"))
        )
    return out.drop("_t", "_g", "_w", "_yr", "_s", "_half", UNCERTAINTY_RATE)
