"""Forecast intervals from simulated future trend changes.

This is the sampling view of the interval: each sample path draws future
changepoints as a Poisson process at the historical rate over the days past
the history, with Laplace rate changes of scale ``mean |delta|``, adds
Normal observation noise, and the interval is the pair of sample quantiles
around the point forecast. One series is one group of bounded size (its
days), simulated with NumPy in a single vectorised step; the random stream
is seeded from the series key, so a rerun gives the same bounds.
"""

from __future__ import annotations

import datetime as dt
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, ModelConfig
from demandcast.operators.fit import fourier_features
from demandcast.schemas import KEYS
from demandcast.session import ship_package

_EPOCH = dt.date(1970, 1, 1)
SAMPLED_SCHEMA = "ds date, store int, item int, yhat double, yhat_lower double, yhat_upper double"


def _seasonality(u: np.ndarray, weekly: np.ndarray, yearly: np.ndarray, config: ModelConfig) -> np.ndarray:
    s = np.zeros(len(u))
    if len(weekly):
        s += fourier_features(u, config.weekly_period, len(weekly) // 2) @ weekly
    if len(yearly):
        s += fourier_features(u, config.yearly_period, len(yearly) // 2) @ yearly
    return s


def sample_intervals(pdf: pd.DataFrame, n_samples: int, config: ModelConfig) -> pd.DataFrame:
    """Point forecast and sampled bounds for every day of one series."""
    first = pdf.iloc[0]
    days = np.asarray(pdf["ds"].to_numpy(), dtype="datetime64[D]").astype(np.int64)
    start = (first["start_ds"] - _EPOCH).days
    end = (first["end_ds"] - _EPOCH).days
    t = (days - start) / float(end - start)
    cp = np.asarray(first["changepoints"], dtype=float)
    delta = np.asarray(first["delta"], dtype=float)
    k, m, sigma, y_scale = float(first["k"]), float(first["m"]), float(first["sigma"]), float(first["y_scale"])
    s = _seasonality(days.astype(float), np.asarray(first["beta_weekly"], float), np.asarray(first["beta_yearly"], float), config)
    base_trend = m + k * t + (np.maximum(t[:, None] - cp[None, :], 0.0) @ delta if cp.size else 0.0)
    yhat = y_scale * base_trend * (1.0 + s)

    seed = zlib.crc32(f"{int(first['store'])}|{int(first['item'])}".encode())
    rng = np.random.default_rng(seed)
    horizon_end = float(t.max())
    lam = float(np.mean(np.abs(delta))) + 1e-8 if delta.size else 1e-8
    # every sample at once: noise on all days, new trend changes only past the history (t > 1)
    samples = y_scale * base_trend * (1.0 + s) + rng.normal(0.0, sigma, (n_samples, len(t))) * y_scale
    future = np.flatnonzero(t > 1.0)
    if horizon_end > 1.0 and cp.size and future.size:
        counts = rng.poisson(cp.size * (horizon_end - 1.0), n_samples)
        width = int(counts.max())
        if width:
            new_cp = 1.0 + rng.random((n_samples, width)) * (horizon_end - 1.0)
            new_delta = rng.laplace(0.0, lam, (n_samples, width))
            new_delta[np.arange(width)[None, :] >= counts[:, None]] = 0.0
            hinge = np.maximum(t[future][None, :, None] - new_cp[:, None, :], 0.0)
            extra = np.einsum("sdj,sj->sd", hinge, new_delta)
            samples[:, future] += y_scale * extra * (1.0 + s[future])[None, :]
    alpha = (1.0 - config.interval_width) / 2.0
    lower, upper = np.quantile(samples, [alpha, 1.0 - alpha], axis=0)
    return pd.DataFrame(
        {
            "ds": pdf["ds"].to_numpy(),
            "store": pdf["store"].to_numpy(),
            "item": pdf["item"].to_numpy(),
            "yhat": yhat,
            "yhat_lower": lower,
            "yhat_upper": upper,
        }
    )


def sampled_intervals(
    history: DataFrame,
    models: DataFrame,
    periods: int = 90,
    n_samples: int = 1000,
    config: ModelConfig = DEFAULT_CONFIG,
    partitions: int | None = None,
) -> DataFrame:
    """History days plus ``periods`` future days per ok model, with simulated interval bounds."""
    spark = history.sparkSession
    ship_package(spark)
    ok = models.where(F.col("status") == "ok").select(
        *KEYS, "start_ds", "end_ds", "y_scale", "k", "m", "sigma", "changepoints", "delta", "beta_weekly", "beta_yearly"
    )
    observed = history.select(*KEYS, "ds").join(ok, list(KEYS)).where(F.col("ds").between(F.col("start_ds"), F.col("end_ds")))
    future = ok.withColumn("ds", F.explode(F.sequence(F.date_add("end_ds", 1), F.date_add("end_ds", periods))))
    days = observed.unionByName(future.select(*observed.columns))
    n = partitions or max(4 * spark.sparkContext.defaultParallelism, 8)
    return (
        days.repartition(n, *KEYS)
        .groupBy(*KEYS)
        .applyInPandas(lambda pdf: sample_intervals(pdf, n_samples, config), SAMPLED_SCHEMA)
    )


