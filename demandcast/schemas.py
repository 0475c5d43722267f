"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

KEYS = ("store", "item")

# The sales file layout: date, store, item, sales, bound by position.
SALES_CSV_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("store", T.IntegerType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("sales", T.IntegerType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("store", T.IntegerType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("ds", T.DateType()),
        T.StructField("y", T.LongType()),
    ]
)

# Forecast table: history days plus the horizon, in the training job's column order.
FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("ds", T.DateType()),
        T.StructField("store", T.IntegerType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("y", T.FloatType()),
        T.StructField("yhat", T.FloatType()),
        T.StructField("yhat_upper", T.FloatType()),
        T.StructField("yhat_lower", T.FloatType()),
        T.StructField("interval_width", T.FloatType()),
        T.StructField("growth", T.StringType()),
        T.StructField("daily_seasonality", T.BooleanType()),
        T.StructField("weekly_seasonality", T.BooleanType()),
        T.StructField("seasonality_mode", T.StringType()),
        T.StructField("yearly_seasonality", T.BooleanType()),
        T.StructField("training_date", T.DateType()),
    ]
)
FORECAST_COLUMNS = [f.name for f in FORECAST_SCHEMA.fields]

EVALUATION_SCHEMA = T.StructType(
    [
        T.StructField("training_date", T.DateType()),
        T.StructField("store", T.IntegerType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("mae", T.FloatType()),
        T.StructField("mse", T.FloatType()),
        T.StructField("rmse", T.FloatType()),
    ]
)

_ARRAY = T.ArrayType(T.DoubleType())

# One fitted model per series, as the fit writes it.
MODEL_SCHEMA = T.StructType(
    [
        T.StructField("store", T.IntegerType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("training_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_obs", T.IntegerType()),
        T.StructField("start_ds", T.DateType()),
        T.StructField("end_ds", T.DateType()),
        T.StructField("y_scale", T.DoubleType()),
        T.StructField("k", T.DoubleType()),
        T.StructField("m", T.DoubleType()),
        T.StructField("sigma", T.DoubleType()),
        T.StructField("changepoints", _ARRAY),
        T.StructField("delta", _ARRAY),
        T.StructField("beta_weekly", _ARRAY),
        T.StructField("beta_yearly", _ARRAY),
    ]
)
MODEL_COLUMNS = [f.name for f in MODEL_SCHEMA.fields]

# Columns a model row needs to be scored.
SCORING_COLUMNS = (
    "start_ds",
    "end_ds",
    "y_scale",
    "k",
    "m",
    "sigma",
    "changepoints",
    "delta",
    "beta_weekly",
    "beta_yearly",
)

# Stored models as saved by every run: model columns plus identity and settings.
REGISTRY_COLUMNS = [
    "model_id",
    "store",
    "item",
    "training_date",
    "saved_at",
    "status",
    "n_obs",
    "start_ds",
    "end_ds",
    "y_scale",
    "k",
    "m",
    "sigma",
    "changepoints",
    "delta",
    "beta_weekly",
    "beta_yearly",
    "interval_width",
    "growth",
    "daily_seasonality",
    "weekly_seasonality",
    "yearly_seasonality",
    "seasonality_mode",
]

SETTINGS_COLUMNS = (
    "interval_width",
    "growth",
    "daily_seasonality",
    "weekly_seasonality",
    "yearly_seasonality",
    "seasonality_mode",
)

PREDICTION_COLUMNS = [
    "request_id",
    "received_at",
    "ds",
    "store",
    "item",
    "model_id",
    "yhat",
    "yhat_lower",
    "yhat_upper",
]
