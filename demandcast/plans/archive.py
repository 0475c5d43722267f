"""Jobs over the forecast archive: evaluation, tracking records and forecast diagnostics."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.config import DEFAULT_CUTOFF, DEFAULT_EXPERIMENT
from demandcast.operators import archive as A
from demandcast.operators import evaluate as E
from demandcast.operators import profiles
from demandcast.operators import tracking as TR
from demandcast.plans.feed import load_complete_history
from demandcast.plans.sql import ARCHIVE_CTES_SQL, HISTORY_CTES_SQL
from demandcast.session import job_dir
from demandcast.sources import store as S
from demandcast.sources.tables import EXPERIMENT_REGISTRY, FORECAST_ARCHIVE, read_table


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FORECAST_ARCHIVE)


IN_SAMPLE_WINDOW_SQL = """
SELECT training_date, store, item, y, yhat, interval_width, growth, daily_seasonality, weekly_seasonality,
       yearly_seasonality, seasonality_mode
FROM forecast_archive WHERE ds < DATE '2018-01-01'
"""


def in_sample_window(spark: SparkSession, tables_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Archived rows dated before the cutoff, in the evaluation's eleven columns (repeats kept)."""
    return E.in_sample_window(_archive(spark, tables_dir), cutoff)


RUN_SETTINGS_SQL = """
SELECT training_date, store, item,
       arg_min(interval_width, ds) AS interval_width, arg_min(growth, ds) AS growth,
       arg_min(daily_seasonality, ds) AS daily_seasonality, arg_min(weekly_seasonality, ds) AS weekly_seasonality,
       arg_min(yearly_seasonality, ds) AS yearly_seasonality, arg_min(seasonality_mode, ds) AS seasonality_mode
FROM forecast_archive WHERE ds < DATE '2018-01-01'
GROUP BY training_date, store, item
"""


def run_settings(spark: SparkSession, tables_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Each evaluated run's settings from its earliest in-sample row."""
    return E.series_settings(_archive(spark, tables_dir), cutoff)


CURRENT_FORECASTS_SQL = """
SELECT * EXCLUDE (latest) FROM (
    SELECT *, MAX(training_date) OVER (PARTITION BY store, item) AS latest FROM (SELECT DISTINCT * FROM forecast_archive)
) WHERE training_date = latest
"""


def current_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' forecast rows from its latest training run, once each."""
    return A.current_forecasts(_archive(spark, tables_dir))


INTERVAL_COVERAGE_SQL = ARCHIVE_CTES_SQL + """
SELECT training_date, store, item, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE yhat_lower <= y AND y <= yhat_upper) AS n_inside,
       CAST(COUNT(*) FILTER (WHERE yhat_lower <= y AND y <= yhat_upper) AS DOUBLE) / COUNT(*) AS coverage
FROM fa WHERE y IS NOT NULL GROUP BY training_date, store, item
"""


def interval_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often stored intervals contain recorded actuals, per run and series."""
    return A.interval_coverage(_archive(spark, tables_dir))


EVALUATE_FORECASTS_SQL = ARCHIVE_CTES_SQL + """
SELECT training_date, store, item, CAST(mae AS FLOAT) AS mae, CAST(mse AS FLOAT) AS mse, CAST(rmse AS FLOAT) AS rmse
FROM evaluation
"""


def write_evaluation_and_runs(
    spark: SparkSession,
    evaluation: DataFrame,
    settings: DataFrame,
    tracking_dir: str,
    experiments: DataFrame,
    experiment: str,
    keys: tuple[str, ...] = TR.RUN_KEYS,
) -> DataFrame:
    """Record one tracking run per evaluation row with its metrics and params; reruns add nothing."""
    exp = ensure_experiment_table(spark, experiments, experiment, f"{tracking_dir}/experiments")
    exp_id = exp.first()["experiment_id"]
    runs = TR.run_records(evaluation, experiment, keys).withColumn("experiment_id", F.lit(exp_id))
    S.append_new_rows(runs, f"{tracking_dir}/runs", ["run_id"])
    keyed = runs.select("run_id", *keys)
    metrics = keyed.join(TR.metric_records(evaluation, keys), list(keys)).select("run_id", "key", "value")
    S.append_new_rows(metrics, f"{tracking_dir}/run_metrics", ["run_id", "key"])
    params = keyed.join(TR.param_records(settings, keys), list(keys)).select("run_id", "key", "value")
    return S.append_new_rows(params, f"{tracking_dir}/run_params", ["run_id", "key"])


_EXPERIMENT_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("artifact_location", T.StringType()),
        T.StructField("lifecycle_stage", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)


def known_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The experiment registry of a folder of tables; an empty one where the folder has none."""
    try:
        return read_table(spark, tables_dir, EXPERIMENT_REGISTRY)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _EXPERIMENT_SCHEMA)


def ensure_experiment_table(spark: SparkSession, given: DataFrame, name: str, path: str) -> DataFrame:
    """Look ``name`` up in the given registry plus experiments created earlier; create it if absent."""
    created = S.read_batches(spark, path, _EXPERIMENT_SCHEMA)
    registry = given.select(*_EXPERIMENT_SCHEMA.fieldNames()).unionByName(created)
    found = TR.ensure_experiment(registry, name)
    row = found.first()
    if not row["reused"]:
        new = spark.createDataFrame(
            [(row["experiment_id"], name, None, "active", dt.datetime.now(dt.timezone.utc))], _EXPERIMENT_SCHEMA
        )
        S.append_batch(new, path)
    return found


def evaluate_forecasts(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """In-sample MAE, MSE and RMSE per training date and series, written as the evaluation table.

    Each evaluation row is also recorded as a tracking run with its metrics
    and settings; a rerun finds the same run ids and records nothing new.
    """
    archive = _archive(spark, tables_dir)
    base = job_dir(spark, "evaluate_forecasts", tables_dir, cutoff)
    evaluation = S.replace_table(E.evaluate_forecasts(archive, cutoff), f"{base}/evaluation")
    write_evaluation_and_runs(
        spark,
        evaluation,
        S.replace_table(E.series_settings(archive, cutoff), f"{base}/settings"),
        f"{base}/tracking",
        known_experiments(spark, tables_dir),
        experiment,
    )
    return evaluation


BEST_RUN_PER_SERIES_SQL = ARCHIVE_CTES_SQL + """
SELECT store, item, arg_max(training_date, (-rmse, training_date)) AS training_date,
       arg_max(rmse, (-rmse, training_date)) AS rmse, COUNT(*) AS n_runs
FROM evaluation GROUP BY store, item
"""


def best_run_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, the training run with the lowest in-sample RMSE (ties: the later run)."""
    return E.best_run_per_series(E.evaluation_metrics(_archive(spark, tables_dir)))


METRIC_DRIFT_SQL = ARCHIVE_CTES_SQL + """
SELECT * FROM (
    SELECT store, item, training_date,
           lag(training_date) OVER w AS prev_training_date,
           lag(rmse) OVER w AS rmse_prev, rmse AS rmse_new, rmse - lag(rmse) OVER w AS change,
           lag(mae) OVER w AS mae_prev, mae AS mae_new
    FROM evaluation WINDOW w AS (PARTITION BY store, item ORDER BY training_date)
) WHERE prev_training_date IS NOT NULL
"""


def metric_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' in-sample errors next to its previous run's."""
    return E.metric_drift(E.evaluation_metrics(_archive(spark, tables_dir)))


def approx_error_quantiles(spark: SparkSession, tables_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Approximate percentiles of absolute in-sample error per training run, with the exact row count."""
    errors = E.absolute_errors(_archive(spark, tables_dir), cutoff)
    return profiles.approx_quantiles(errors, ["training_date"], "a", F.count(F.lit(1)).alias("n"))


FORECAST_BIAS_BY_WEEKDAY_SQL = ARCHIVE_CTES_SQL + """
SELECT training_date, store, item, CAST(isodow(ds) AS INTEGER) AS weekday, COUNT(*) AS n,
       AVG(CAST(y AS DOUBLE) - CAST(yhat AS DOUBLE)) AS mean_error,
       AVG(ABS(CAST(y AS DOUBLE) - CAST(yhat AS DOUBLE))) AS mae
FROM fa WHERE ds < DATE '2018-01-01' AND y IS NOT NULL AND yhat IS NOT NULL
GROUP BY training_date, store, item, isodow(ds)
"""


def forecast_bias_by_weekday(spark: SparkSession, tables_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Mean signed in-sample error per run, series and weekday: weekly patterns the model missed."""
    return E.forecast_bias_by_weekday(_archive(spark, tables_dir), cutoff)


EVALUATION_SUMMARY_SQL = ARCHIVE_CTES_SQL + """
SELECT training_date, COUNT(*) AS n_series, AVG(mae) AS mean_mae, AVG(rmse) AS mean_rmse, MAX(rmse) AS max_rmse
FROM evaluation GROUP BY training_date
"""


def evaluation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy across all series per training run."""
    return E.evaluation_summary(E.evaluation_metrics(_archive(spark, tables_dir)))


ERROR_ROLLUP_BY_STORE_SQL = ARCHIVE_CTES_SQL + """
SELECT training_date, store, COUNT(*) AS n,
       AVG(ABS(CAST(y AS DOUBLE) - CAST(yhat AS DOUBLE))) AS mae,
       SQRT(AVG((CAST(y AS DOUBLE) - CAST(yhat AS DOUBLE)) * (CAST(y AS DOUBLE) - CAST(yhat AS DOUBLE)))) AS rmse
FROM fa WHERE ds < DATE '2018-01-01' AND y IS NOT NULL AND yhat IS NOT NULL
GROUP BY training_date, store
"""


def error_rollup_by_store(spark: SparkSession, tables_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """In-sample errors pooled over a store's items per training run."""
    return A.error_rollup_by_store(_archive(spark, tables_dir), cutoff)


STORE_FORECAST_ROLLUP_SQL = ARCHIVE_CTES_SQL + """
SELECT training_date, store, ds, SUM(CAST(yhat AS DOUBLE)) AS yhat_total, COUNT(*) AS n_items
FROM fa WHERE y IS NULL GROUP BY training_date, store, ds
"""


def store_forecast_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Future item forecasts summed to store level per run and day."""
    return A.store_forecast_rollup(_archive(spark, tables_dir))


FORECAST_REVISIONS_SQL = ARCHIVE_CTES_SQL + """
, runs AS (
    SELECT store, item, training_date,
           lag(training_date) OVER (PARTITION BY store, item ORDER BY training_date) AS prev_training_date
    FROM (SELECT DISTINCT store, item, training_date FROM fa)
)
SELECT n.store, n.item, n.training_date, r.prev_training_date, n.ds, p.yhat AS yhat_prev, n.yhat AS yhat_new,
       CAST(n.yhat AS DOUBLE) - CAST(p.yhat AS DOUBLE) AS revision
FROM fa n
JOIN runs r ON n.store = r.store AND n.item = r.item AND n.training_date = r.training_date
JOIN fa p ON p.store = n.store AND p.item = n.item AND p.ds = n.ds AND p.training_date = r.prev_training_date
WHERE p.y IS NULL
"""


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each run revised the previous run's future forecasts, per series and day."""
    return A.forecast_revisions(_archive(spark, tables_dir))


VALIDATE_FORECAST_ARCHIVE_SQL = ARCHIVE_CTES_SQL + """
SELECT training_date, store, item, ds, reason IS NULL AS valid, reason FROM (
    SELECT *, CASE
        WHEN yhat_lower > yhat_upper THEN 'bad_interval'
        WHEN yhat < yhat_lower OR yhat > yhat_upper THEN 'outside_interval'
        WHEN y IS NULL AND ds < training_date THEN 'missing_actual'
        WHEN NOT (interval_width = CAST(0.95 AS FLOAT) AND growth = 'linear' AND NOT daily_seasonality
                  AND weekly_seasonality AND yearly_seasonality AND seasonality_mode = 'multiplicative') THEN 'bad_settings'
        END AS reason
    FROM fa
)
"""


def validate_forecast_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct archived row with the first check it fails; rejected rows go to a quarantine."""
    checked = A.validate_forecast_archive(_archive(spark, tables_dir))
    # one pass writes the accepted rows (valid=true) and the quarantine (valid=false)
    everything, _ok, _quarantine = S.write_checked(
        checked, f"{job_dir(spark, 'validate_forecast_archive', tables_dir)}/rows"
    )
    return everything.select("training_date", "store", "item", "ds", "valid", "reason")


OUT_OF_SAMPLE_ERRORS_SQL = HISTORY_CTES_SQL + """
, fa AS (SELECT DISTINCT * FROM forecast_archive),
matched AS (
    SELECT f.training_date, f.store, f.item, CAST(h.y AS DOUBLE) - CAST(f.yhat AS DOUBLE) AS e
    FROM fa f JOIN complete h ON f.store = h.store AND f.item = h.item AND f.ds = h.ds
    WHERE f.y IS NULL
)
SELECT training_date, store, item, COUNT(*) AS n, AVG(ABS(e)) AS mae, SQRT(AVG(e * e)) AS rmse, AVG(-e) AS bias
FROM matched GROUP BY training_date, store, item
"""


def out_of_sample_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored future forecasts against actuals that landed later, per run and series."""
    return A.out_of_sample_errors(_archive(spark, tables_dir), load_complete_history(spark, tables_dir))


ERROR_BY_HORIZON_SQL = HISTORY_CTES_SQL + """
, fa AS (SELECT DISTINCT * FROM forecast_archive),
lasts AS (
    SELECT *, MAX(CASE WHEN y IS NOT NULL THEN ds END) OVER (PARTITION BY training_date, store, item) AS last_actual
    FROM fa
),
matched AS (
    SELECT f.training_date, CAST(f.ds - f.last_actual AS INTEGER) AS horizon,
           CAST(h.y AS DOUBLE) - CAST(f.yhat AS DOUBLE) AS e
    FROM lasts f JOIN complete h ON f.store = h.store AND f.item = h.item AND f.ds = h.ds
    WHERE f.y IS NULL
)
SELECT training_date, horizon, COUNT(*) AS n, AVG(ABS(e)) AS mae, SQRT(AVG(e * e)) AS rmse
FROM matched GROUP BY training_date, horizon
"""


def error_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error against later actuals by lead time, pooled over series, per run."""
    return A.error_by_horizon(_archive(spark, tables_dir), load_complete_history(spark, tables_dir))


INTERVAL_BREACHES_SQL = HISTORY_CTES_SQL + """
, fa AS (SELECT DISTINCT * FROM forecast_archive)
SELECT f.training_date, f.store, f.item, f.ds, h.y AS actual, f.yhat, f.yhat_lower, f.yhat_upper,
       CASE WHEN CAST(h.y AS DOUBLE) < CAST(f.yhat_lower AS DOUBLE) THEN 'below' ELSE 'above' END AS direction
FROM fa f JOIN complete h ON f.store = h.store AND f.item = h.item AND f.ds = h.ds
WHERE CAST(h.y AS DOUBLE) < CAST(f.yhat_lower AS DOUBLE) OR CAST(h.y AS DOUBLE) > CAST(f.yhat_upper AS DOUBLE)
"""


def interval_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose actual daily sales fall outside a stored forecast interval."""
    return A.interval_breaches(_archive(spark, tables_dir), load_complete_history(spark, tables_dir))


# --- tracking ------------------------------------------------------------------------------

def ensure_experiments(spark: SparkSession, tables_dir: str, name: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The active experiment with exactly this name, or a newly created one appended to the registry."""
    path = f"{job_dir(spark, 'ensure_experiments', tables_dir)}/experiments"
    return ensure_experiment_table(spark, known_experiments(spark, tables_dir), name, path)


RUN_NAMES_SQL = ARCHIVE_CTES_SQL + """
SELECT 'demand_eval_v4' AS experiment, 'store=' || store || '_item' || item AS run_name, training_date, store, item
FROM evaluation
"""


def run_records(spark: SparkSession, tables_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """One tracking run per evaluated run and series, with a stable id; only new runs are appended."""
    evaluation = E.evaluation_metrics(_archive(spark, tables_dir))
    runs = TR.run_records(evaluation, experiment)
    stored = S.append_new_rows(runs, f"{job_dir(spark, 'run_records', tables_dir)}/runs", ["run_id"])
    return stored.where(F.col("experiment") == experiment)


METRIC_RECORDS_SQL = ARCHIVE_CTES_SQL + """
SELECT training_date, store, item, key, value FROM (
    SELECT training_date, store, item, 'mae' AS key, CAST(CAST(mae AS FLOAT) AS DOUBLE) AS value FROM evaluation
    UNION ALL SELECT training_date, store, item, 'mse', CAST(CAST(mse AS FLOAT) AS DOUBLE) FROM evaluation
    UNION ALL SELECT training_date, store, item, 'rmse', CAST(CAST(rmse AS FLOAT) AS DOUBLE) FROM evaluation
)
"""


def metric_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three metric rows per evaluated run; a rerun appends nothing."""
    evaluation = E.evaluate_forecasts(_archive(spark, tables_dir))
    rows = TR.metric_records(evaluation)
    path = f"{job_dir(spark, 'metric_records', tables_dir)}/run_metrics"
    return S.append_new_rows(rows, path, ["training_date", "store", "item", "key"])


_SETTING_TEXT_SQL = """
, first_rows AS (
    SELECT training_date, store, item, arg_min(
        struct_pack(interval_width, growth, daily_seasonality, weekly_seasonality, yearly_seasonality, seasonality_mode), ds) AS s
    FROM fa WHERE ds < DATE '2018-01-01' GROUP BY training_date, store, item
),
params AS (
    SELECT e.training_date, e.store, e.item, unnest([
        {'key': 'store', 'value': CAST(e.store AS VARCHAR)},
        {'key': 'item', 'value': CAST(e.item AS VARCHAR)},
        {'key': 'interval_width', 'value': CAST(s.interval_width AS VARCHAR)},
        {'key': 'growth', 'value': s.growth},
        {'key': 'daily_seasonality', 'value': CASE WHEN s.daily_seasonality THEN 'True' ELSE 'False' END},
        {'key': 'weekly_seasonality', 'value': CASE WHEN s.weekly_seasonality THEN 'True' ELSE 'False' END},
        {'key': 'yearly_seasonality', 'value': CASE WHEN s.yearly_seasonality THEN 'True' ELSE 'False' END},
        {'key': 'seasonality_mode', 'value': s.seasonality_mode}
    ], recursive := true)
    FROM evaluation e JOIN first_rows f ON e.training_date = f.training_date AND e.store = f.store AND e.item = f.item
)
"""

PARAM_RECORDS_SQL = ARCHIVE_CTES_SQL + _SETTING_TEXT_SQL + "SELECT training_date, store, item, key, value FROM params"


def param_records(spark: SparkSession, tables_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Eight text parameter rows per evaluated run; a rerun appends nothing."""
    archive = _archive(spark, tables_dir)
    evaluated = E.evaluation_metrics(archive, cutoff).select(*TR.RUN_KEYS)
    settings = E.series_settings(archive, cutoff).join(evaluated, list(TR.RUN_KEYS), "left_semi")
    rows = TR.param_records(settings)
    path = f"{job_dir(spark, 'param_records', tables_dir)}/run_params"
    return S.append_new_rows(rows, path, ["training_date", "store", "item", "key"])


TRACK_EVALUATION_RUNS_SQL = ARCHIVE_CTES_SQL + _SETTING_TEXT_SQL + """
SELECT 'demand_eval_v4' AS experiment, training_date, store, item, 'store=' || store || '_item' || item AS run_name,
       key, metric_value, param_value
FROM (
    SELECT training_date, store, item, 'mae' AS key, CAST(CAST(mae AS FLOAT) AS DOUBLE) AS metric_value,
           CAST(NULL AS VARCHAR) AS param_value FROM evaluation
    UNION ALL SELECT training_date, store, item, 'mse', CAST(CAST(mse AS FLOAT) AS DOUBLE), NULL FROM evaluation
    UNION ALL SELECT training_date, store, item, 'rmse', CAST(CAST(rmse AS FLOAT) AS DOUBLE), NULL FROM evaluation
    UNION ALL SELECT training_date, store, item, key, NULL, value FROM params
)
"""


def track_evaluation_runs(
    spark: SparkSession,
    tables_dir: str,
    experiment: str = DEFAULT_EXPERIMENT,
    cutoff: dt.date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Record every evaluated series as a run with 3 metrics and 8 params; reruns add nothing.

    Returns the metric and param rows of all runs in one long table.
    """
    archive = _archive(spark, tables_dir)
    base = job_dir(spark, "track_evaluation_runs", tables_dir, cutoff)
    # the evaluation and settings are small (one row per run and series); store them once
    evaluation = S.replace_table(E.evaluate_forecasts(archive, cutoff), f"{base}/evaluation")
    settings = S.replace_table(E.series_settings(archive, cutoff), f"{base}/settings")
    write_evaluation_and_runs(
        spark, evaluation, settings, f"{base}/tracking", known_experiments(spark, tables_dir), experiment
    )
    return TR.tracking_rows(evaluation, settings, experiment)




FORECAST_SKILL_SQL = HISTORY_CTES_SQL + """
, fa AS (SELECT DISTINCT * FROM forecast_archive),
origins AS (
    SELECT training_date, store, item, MAX(ds) AS origin FROM fa WHERE y IS NOT NULL GROUP BY ALL
),
tested AS (
    SELECT f.training_date, f.store, f.item, f.ds, CAST(c.y AS DOUBLE) AS actual, CAST(f.yhat AS DOUBLE) AS yhat,
           (SELECT arg_max(h.y, h.ds) FROM complete h
            WHERE h.store = f.store AND h.item = f.item AND h.ds <= o.origin AND isodow(h.ds) = isodow(f.ds)) AS naive
    FROM fa f JOIN origins o USING (training_date, store, item)
    JOIN complete c ON c.store = f.store AND c.item = f.item AND c.ds = f.ds
    WHERE f.y IS NULL AND f.ds > o.origin
)
SELECT training_date, store, item, COUNT(*) AS n, AVG(ABS(actual - yhat)) AS mae, AVG(ABS(actual - naive)) AS naive_mae,
       CASE WHEN AVG(ABS(actual - naive)) <> 0 THEN 1 - AVG(ABS(actual - yhat)) / AVG(ABS(actual - naive)) END AS skill
FROM tested WHERE naive IS NOT NULL GROUP BY training_date, store, item
"""


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For which series do stored forecasts beat a plain repeat of the last known week?"""
    return A.forecast_skill(_archive(spark, tables_dir), load_complete_history(spark, tables_dir))
