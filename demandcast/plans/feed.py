"""Jobs over the delivered sales feed: landing, parsing, validation and the daily history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.operators import history as H
from demandcast.operators import incremental, profiles
from demandcast.operators.ordering import with_position
from demandcast.plans.sql import HISTORY_CTES_SQL, PARSED_COLUMNS_SQL
from demandcast.session import job_dir
from demandcast.sources import landing
from demandcast.sources import store as S
from demandcast.sources.tables import FORECAST_ARCHIVE, LANDING_LOG, SALES_FEED, read_table, register_views
from demandcast.schemas import HISTORY_SCHEMA

UTC = dt.timezone.utc


def _feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, SALES_FEED), read_table(spark, tables_dir, LANDING_LOG)


def land_once_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed land-once lines: each file's earliest complete delivery, each line once."""
    feed, log = _feed(spark, tables_dir)
    return landing.land_once_lines(feed, log)


def load_complete_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete daily history (no nulls) from the land-once lines."""
    return H.complete_history(land_once_parsed(spark, tables_dir))


def query_tables(spark: SparkSession, tables_dir: str, statement: str = "SELECT * FROM train") -> DataFrame:
    """Answer an SQL statement over ``train``, the landed sales lines, and ``new_forecasts``, the forecast archive."""
    train = land_once_parsed(spark, tables_dir).select("date", "store", "item", "sales")
    register_views(train=train, new_forecasts=read_table(spark, tables_dir, FORECAST_ARCHIVE))
    return spark.sql(statement)


# --- parsing and landing -------------------------------------------------------------------

PARSE_SALES_FEED_SQL = f"SELECT {PARSED_COLUMNS_SQL} FROM sales_feed"


def parse_sales_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw feed row with its cells parsed strictly; unparseable cells become null."""
    feed, _ = _feed(spark, tables_dir)
    return landing.parse_sales_lines(feed)


LANDING_DECISIONS_SQL = """
SELECT dataset, file_name,
       arg_min(delivery_id, (landed_at, delivery_id)) FILTER (WHERE complete) AS chosen_delivery_id,
       COUNT(*) AS n_deliveries,
       COUNT(*) FILTER (WHERE NOT complete) AS n_incomplete,
       GREATEST(COUNT(*) FILTER (WHERE complete) - 1, 0) AS ignored_resends,
       COALESCE(MIN(checksum) FILTER (WHERE complete) <> MAX(checksum) FILTER (WHERE complete), false) AS changed_resend
FROM landing_log
GROUP BY dataset, file_name
"""


def landing_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which delivery counts for every delivered file of every dataset, recorded as a table.

    The recorded table is what a restart consults: a file whose chosen
    delivery is null has not landed and is loaded on the next run.
    """
    _, log = _feed(spark, tables_dir)
    decisions = landing.landing_decisions(log).drop("chosen_landed_at")
    return S.replace_table(decisions, f"{job_dir(spark, 'landing_decisions', tables_dir)}/decisions")


RECONCILE_DELIVERIES_SQL = """
WITH per_delivery AS (
    SELECT file_name, landed_at, COUNT(DISTINCT line_no) AS landed_lines, COUNT(*) AS loaded_rows
    FROM sales_feed GROUP BY file_name, landed_at
)
SELECT l.delivery_id, l.file_name, l.landed_at, l.complete, l.declared_lines,
       COALESCE(p.landed_lines, 0) AS landed_lines, COALESCE(p.loaded_rows, 0) AS loaded_rows,
       CASE WHEN COALESCE(p.landed_lines, 0) < l.declared_lines THEN 'partial'
            WHEN COALESCE(p.loaded_rows, 0) > COALESCE(p.landed_lines, 0) THEN 'duplicated'
            WHEN COALESCE(p.landed_lines, 0) > l.declared_lines THEN 'extra'
            ELSE 'ok' END AS status
FROM landing_log l LEFT JOIN per_delivery p ON l.file_name = p.file_name AND l.landed_at = p.landed_at
WHERE l.dataset = 'train'
"""


def reconcile_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales file delivery: lines landed against declared, with partial and double loads flagged."""
    feed, log = _feed(spark, tables_dir)
    return landing.reconcile_deliveries(log, feed)


LAND_SALES_FILES_SQL = HISTORY_CTES_SQL + "SELECT * FROM parsed"


def land_sales_files(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Land each sales file once into a typed table; reruns and restarts add nothing.

    Files already in the landed table are skipped; a file with no complete
    delivery counts as absent and is picked up by a later run.
    """
    feed, log = _feed(spark, tables_dir)
    path = target or f"{job_dir(spark, 'land_sales_files', tables_dir)}/landed"
    return land_files(feed, log, path)


_LANDED_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("delivery_id", T.LongType()),
    ]
)


def land_files(feed: DataFrame, log: DataFrame, path: str) -> DataFrame:
    """Land every file whose chosen delivery is not in the table at ``path`` yet; return the table.

    Each run appends one batch of lines together with a manifest of the
    deliveries it landed; the manifest (one row per file) is what later runs
    check, so finding the files still to land never rescans landed lines.
    """
    spark = feed.sparkSession
    landed_schema = landing.parse_sales_lines(feed.limit(0)).schema
    landed_files = S.read_manifest(spark, path, _LANDED_FILES)
    todo = landing.chosen_deliveries(log).join(landed_files.select("file_name"), "file_name", "left_anti").persist()
    try:
        if not todo.isEmpty():
            S.append_batch(landing.delivery_lines(feed, todo), path, manifest=todo.select(*_LANDED_FILES.fieldNames()))
    finally:
        todo.unpersist()
    return S.read_batches(spark, path, landed_schema)


VALIDATE_SALES_FEED_SQL = HISTORY_CTES_SQL + """
SELECT file_name, line_no,
       ("date" IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL AND sales IS NOT NULL) AS valid,
       CASE WHEN "date" IS NULL THEN 'bad_date' WHEN store IS NULL THEN 'bad_store'
            WHEN item IS NULL THEN 'bad_item' WHEN sales IS NULL THEN 'bad_sales' END AS reason
FROM parsed
"""


def validate_sales_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land-once lines split into a clean table and a quarantine with the first broken rule."""
    checked = landing.validate_lines(land_once_parsed(spark, tables_dir))
    base = job_dir(spark, "validate_sales_feed", tables_dir)
    # one pass writes the clean table (valid=true) and the quarantine (valid=false)
    everything, _clean, _quarantine = S.write_checked(checked, f"{base}/lines")
    return everything.select("file_name", "line_no", "valid", "reason")


# --- the daily history -------------------------------------------------------------------

DAILY_HISTORY_SQL = HISTORY_CTES_SQL + "SELECT * FROM daily"


def daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per store, item and day from the land-once lines (null groups kept)."""
    return H.daily_history(land_once_parsed(spark, tables_dir))


COMPLETE_HISTORY_SQL = HISTORY_CTES_SQL + "SELECT * FROM complete"


def complete_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily history rows with no null: the exact input of the per-series fit."""
    return load_complete_history(spark, tables_dir)


ORDERED_HISTORY_SQL = HISTORY_CTES_SQL + """
SELECT *, row_number() OVER (ORDER BY store, item, ds) AS position FROM complete
"""


def ordered_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete history in store, item, day order with each row's 1-based position."""
    return with_position(load_complete_history(spark, tables_dir), ["store", "item", "ds"])


HISTORY_PREVIEW_SQL = HISTORY_CTES_SQL + "SELECT * FROM complete ORDER BY store, item, ds LIMIT 20"


def history_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the complete history in store, item, day order."""
    return H.preview(load_complete_history(spark, tables_dir), ["store", "item", "ds"], n)


LATE_LINE_REPORT_SQL = HISTORY_CTES_SQL + """
, months AS (
    SELECT CASE WHEN TRY_CAST(regexp_extract(file_name, '([0-9]{4})([0-9]{2})\\.csv$', 2) AS INTEGER) BETWEEN 1 AND 12
                THEN make_date(TRY_CAST(regexp_extract(file_name, '([0-9]{4})([0-9]{2})\\.csv$', 1) AS INTEGER),
                               TRY_CAST(regexp_extract(file_name, '([0-9]{4})([0-9]{2})\\.csv$', 2) AS INTEGER), 1)
           END AS file_month,
           "date"
    FROM parsed WHERE "date" IS NOT NULL
)
SELECT file_month, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE "date" < file_month) AS late_lines,
       CAST(MAX(CASE WHEN "date" < file_month THEN file_month - "date" END) AS INTEGER) AS max_days_late
FROM months WHERE file_month IS NOT NULL GROUP BY file_month
"""


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file month: lines, lines dated before that month, and the largest delay in days."""
    return profiles.late_line_report(land_once_parsed(spark, tables_dir))


SERIES_PROFILE_SQL = HISTORY_CTES_SQL + """
SELECT store, item, MIN(ds) AS first_ds, MAX(ds) AS last_ds, COUNT(*) AS n_days,
       CAST(MAX(ds) - MIN(ds) + 1 AS INTEGER) AS span_days, CAST(SUM(y) AS BIGINT) AS total_y,
       CAST(SUM(y) AS DOUBLE) / COUNT(*) AS mean_y,
       COUNT(*) FILTER (WHERE y = 0) AS zero_days, COUNT(*) FILTER (WHERE y < 0) AS negative_days,
       CAST(MAX(ABS(y)) AS BIGINT) AS max_abs_y
FROM complete GROUP BY store, item
"""


def series_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, observed days, totals, zero and negative days and scale of each series."""
    return profiles.series_profile(load_complete_history(spark, tables_dir))


HISTORY_GAPS_SQL = HISTORY_CTES_SQL + """
, prev AS (
    SELECT store, item, ds, lag(ds) OVER (PARTITION BY store, item ORDER BY ds) AS prev_ds FROM complete
)
SELECT store, item, CAST(prev_ds + 1 AS DATE) AS gap_start, CAST(ds - 1 AS DATE) AS gap_end,
       CAST(ds - prev_ds - 1 AS INTEGER) AS gap_days
FROM prev WHERE ds - prev_ds > 1
"""


def history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing days inside each series' observed span."""
    return profiles.history_gaps(load_complete_history(spark, tables_dir))


WEEKDAY_PROFILE_SQL = HISTORY_CTES_SQL + """
SELECT store, item, CAST(isodow(ds) AS INTEGER) AS weekday, COUNT(*) AS n_days, AVG(CAST(y AS DOUBLE)) AS mean_y
FROM complete GROUP BY store, item, isodow(ds)
"""


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily sales per series and ISO weekday."""
    return profiles.weekday_profile(load_complete_history(spark, tables_dir))


STORE_DAILY_TOTALS_SQL = HISTORY_CTES_SQL + """
SELECT store, ds, CAST(SUM(y) AS BIGINT) AS total_y, COUNT(*) AS n_items FROM complete GROUP BY store, ds
"""


def store_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-level daily totals over items, with the number of items sold."""
    return profiles.store_daily_totals(load_complete_history(spark, tables_dir))


FUTURE_CALENDAR_SQL = HISTORY_CTES_SQL + """
SELECT store, item, ds, false AS is_future FROM complete
UNION ALL
SELECT store, item, CAST(last_ds + CAST(d AS INTEGER) AS DATE) AS ds, true AS is_future
FROM (SELECT store, item, MAX(ds) AS last_ds FROM complete GROUP BY store, item), range(1, 91) r(d)
"""


def future_calendar(spark: SparkSession, tables_dir: str, periods: int = 90) -> DataFrame:
    """Each series' observed days plus ``periods`` days after its own last day."""
    return profiles.future_calendar(load_complete_history(spark, tables_dir), periods)


FIT_ELIGIBILITY_SQL = HISTORY_CTES_SQL + """
SELECT store, item, COUNT(*) AS n_days, MIN(y) = MAX(y) AS is_constant,
       CASE WHEN COUNT(*) < 2 THEN 'too_short' ELSE 'ok' END AS status
FROM complete GROUP BY store, item
"""


def fit_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each series can be fitted: too short, constant, or ok."""
    return profiles.fit_eligibility(load_complete_history(spark, tables_dir))


HISTORY_OUTLIERS_SQL = HISTORY_CTES_SQL + """
, med AS (SELECT store, item, median(CAST(y AS DOUBLE)) AS median_y FROM complete GROUP BY store, item),
dev AS (SELECT c.*, m.median_y, abs(c.y - m.median_y) AS d FROM complete c JOIN med m USING (store, item)),
mad AS (SELECT store, item, median(d) AS mad FROM dev GROUP BY store, item)
SELECT dev.store, dev.item, ds, y, median_y, mad, (y - median_y) / (1.4826 * mad) AS score
FROM dev JOIN mad USING (store, item)
WHERE mad > 0 AND abs((y - median_y) / (1.4826 * mad)) > 3.0
"""


def history_outliers(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Days of unusual demand per series (robust z-score above ``threshold``), to check before fitting."""
    return profiles.history_outliers(load_complete_history(spark, tables_dir), threshold)


def approx_series_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct items sold per store and month (HyperLogLog++, about 1% error)."""
    return profiles.approx_series_count(load_complete_history(spark, tables_dir))


def approx_sales_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily sales per series."""
    return profiles.approx_quantiles(load_complete_history(spark, tables_dir), ["store", "item"], "y")


# --- incremental upkeep --------------------------------------------------------------------

CHANGED_SERIES_DAYS_SQL = HISTORY_CTES_SQL + """
SELECT store, item, "date" AS ds,
       CAST(SUM(sales) FILTER (WHERE landed_at < TIMESTAMPTZ '2017-01-01 00:00:00+00') AS BIGINT) AS old_y,
       CAST(SUM(sales) AS BIGINT) AS new_y,
       COUNT(*) FILTER (WHERE landed_at >= TIMESTAMPTZ '2017-01-01 00:00:00+00') AS new_lines
FROM parsed
WHERE store IS NOT NULL AND item IS NOT NULL AND "date" IS NOT NULL
GROUP BY store, item, "date"
HAVING COUNT(*) FILTER (WHERE landed_at >= TIMESTAMPTZ '2017-01-01 00:00:00+00') > 0
"""


def changed_series_days(spark: SparkSession, tables_dir: str, since: dt.datetime = dt.datetime(2017, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Series-days whose sum changes through deliveries landed at or after ``since``."""
    return incremental.changed_series_days(land_once_parsed(spark, tables_dir), since)


INCREMENTAL_DAILY_HISTORY_SQL = COMPLETE_HISTORY_SQL


def incremental_daily_history(
    spark: SparkSession, tables_dir: str, since: dt.datetime = dt.datetime(2016, 1, 1, tzinfo=UTC)
) -> DataFrame:
    """Build the history from deliveries landed before ``since``, then merge the later ones in.

    Only deliveries that are not in the table yet are read, so a call with
    nothing new reads no sales lines.
    """
    feed, log = _feed(spark, tables_dir)
    chosen = landing.chosen_deliveries(log)
    path = f"{job_dir(spark, 'incremental_daily_history', tables_dir)}/daily"
    merge_deliveries(feed, chosen.where(F.col("landed_at") < F.lit(since)), path)
    return merge_deliveries(feed, chosen, path)


def merge_deliveries(feed: DataFrame, chosen: DataFrame, path: str) -> DataFrame:
    """Add the daily sums of deliveries that the table at ``path`` lacks; return the complete history.

    Each merge appends its own sums and the list of its deliveries in one
    commit. Sums add up, so the history is their total per series and day.
    """
    spark = feed.sparkSession
    merged = S.read_manifest(spark, path, _LANDED_FILES).select("file_name")
    todo = chosen.join(merged, "file_name", "left_anti").select(*_LANDED_FILES.fieldNames()).persist()
    try:
        if not todo.isEmpty():
            S.append_batch(H.complete_history(landing.delivery_lines(feed, todo)), path, manifest=todo)
    finally:
        todo.unpersist()
    return S.read_batches(spark, path, HISTORY_SCHEMA).groupBy("store", "item", "ds").agg(F.sum("y").alias("y"))


RESEND_IMPACT_SQL = HISTORY_CTES_SQL + f"""
, latest AS (
    SELECT file_name, MAX(landed_at) AS landed_at FROM landing_log WHERE dataset = 'train' AND complete GROUP BY file_name
),
resent AS (
    SELECT DISTINCT ON (f.file_name, f.line_no) f.*
    FROM sales_feed f JOIN latest l ON f.file_name = l.file_name AND f.landed_at = l.landed_at
),
corrected AS (
    SELECT store, item, "date" AS ds, CAST(SUM(sales) AS BIGINT) AS y FROM (SELECT {PARSED_COLUMNS_SQL} FROM resent)
    WHERE store IS NOT NULL AND item IS NOT NULL AND "date" IS NOT NULL
    GROUP BY store, item, "date" HAVING SUM(sales) IS NOT NULL
)
SELECT store, item, ds, a.y AS landed_y, b.y AS corrected_y,
       CAST(COALESCE(b.y, 0) - COALESCE(a.y, 0) AS BIGINT) AS change
FROM complete a FULL JOIN corrected b USING (store, item, ds)
WHERE a.y IS DISTINCT FROM b.y
"""


def resend_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of history that corrected resends would change; the land-once rule ignores such resends."""
    return incremental.resend_impact(*_feed(spark, tables_dir))
