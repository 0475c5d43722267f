"""Model settings and job defaults, in one place.

The training job stamps the same six settings on every forecast row that it
used to configure the model, so they live in one frozen object.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from statistics import NormalDist

# Evaluation cutoff: in-sample metrics use forecast rows dated strictly before it.
DEFAULT_CUTOFF = dt.date(2018, 1, 1)
# Default experiment that evaluation runs are recorded under.
DEFAULT_EXPERIMENT = "demand_eval_v4"
# Days forecast after each series' own last observed day.
DEFAULT_HORIZON = 90


@dataclass(frozen=True)
class ModelConfig:
    """Settings of the per-series model.

    The first six fields are the settings recorded with every forecast and
    tracking run. The rest fix the model's priors and structure.
    """

    interval_width: float = 0.95
    growth: str = "linear"
    daily_seasonality: bool = False
    weekly_seasonality: bool = True
    yearly_seasonality: bool = True
    seasonality_mode: str = "multiplicative"

    horizon: int = DEFAULT_HORIZON
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    trend_prior_scale: float = 5.0
    sigma_prior_scale: float = 0.5
    weekly_period: float = 7.0
    weekly_order: int = 3
    yearly_period: float = 365.25
    yearly_order: int = 10

    def __post_init__(self) -> None:
        if self.growth != "linear":
            raise ValueError(f"only linear growth is supported, got {self.growth!r}")
        if self.seasonality_mode not in ("multiplicative", "additive"):
            raise ValueError(f"seasonality is multiplicative or additive, got {self.seasonality_mode!r}")
        if self.daily_seasonality:
            raise ValueError("daily seasonality needs sub-daily data; daily series cannot use it")
        if not 0.0 < self.interval_width < 1.0:
            raise ValueError("interval_width must lie strictly between 0 and 1")
        if self.horizon < 0:
            raise ValueError("horizon must be non-negative")

    @property
    def z(self) -> float:
        """Two-sided normal quantile of the interval, to six decimals (1.959964 at 95%)."""
        return round(NormalDist().inv_cdf(0.5 + self.interval_width / 2.0), 6)

    def settings(self) -> dict[str, object]:
        """The six settings in the order the forecast table stores them."""
        return {
            "interval_width": self.interval_width,
            "growth": self.growth,
            "daily_seasonality": self.daily_seasonality,
            "weekly_seasonality": self.weekly_seasonality,
            "seasonality_mode": self.seasonality_mode,
            "yearly_seasonality": self.yearly_seasonality,
        }


DEFAULT_CONFIG = ModelConfig()
