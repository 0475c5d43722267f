"""Writers and readers for the tables the jobs own.

Parquet files cannot be changed in place, so tables that grow by runs are
kept as numbered batch folders plus a small commit log:

* a run writes its rows to ``<table>/batch=<n>``, replacing any leftover of
  an earlier attempt at the same number;
* only after that write succeeds is ``n`` appended to ``<table>/_commits``;
* readers read the committed batches only.

A run that stops part way therefore leaves nothing visible, and the next run
reuses the batch number. The commit log holds one tiny row per run, with a digest
of the rows written: a new version that equals the last one is not committed, so
reruns on unchanged input keep storage level.

A table can also be replaced part by part, for example one training date at a
time. A batch then names the parts it holds, and readers take each part from the
newest batch that has it.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("digest", T.StringType()),
        T.StructField("parts", T.ArrayType(T.StringType())),
    ]
)


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the path now
        return df
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no file in it yet
            return None
        raise


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    return _read_or_none(spark, path, schema)


def _commits(spark: SparkSession, table: str) -> list[T.Row]:
    """The table's commit log, in order."""
    log = _read_or_none(spark, f"{table}/{_COMMITS}", _COMMIT_SCHEMA)
    return [] if log is None else sorted(log.collect(), key=lambda row: row.batch)


def _commit(spark: SparkSession, table: str, batch: int, digest: str | None = None, parts: list[str] | None = None) -> None:
    row = (batch, dt.datetime.now(dt.timezone.utc), digest, parts)
    spark.createDataFrame([row], _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/{_COMMITS}")


def _batch_path(table: str, batch: int) -> str:
    return f"{table}/batch={batch:06d}"


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Batch numbers recorded in the table's commit log, ascending."""
    return sorted({row.batch for row in _commits(spark, table)})


def append_batch(df: DataFrame, table: str, manifest: DataFrame | None = None) -> int:
    """Write ``df`` as the table's next batch and commit it; returns the batch number.

    ``manifest`` (optional, small) describes the batch, for example the
    deliveries it landed; it is written beside the batch and becomes visible
    with the same commit.
    """
    spark = df.sparkSession
    done = committed_batches(spark, table)
    batch = (done[-1] + 1) if done else 0
    df.write.mode("overwrite").parquet(f"{table}/batch={batch:06d}")
    if manifest is not None:
        manifest.write.mode("overwrite").parquet(f"{table}/_manifest/batch={batch:06d}")
    _commit(spark, table, batch)
    return batch


def land_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the table at ``path`` only if nothing was committed there yet; return the table.

    A target left unfinished by a stopped write has no commit and counts as
    absent, so the next call writes it again; a finished target is never
    reloaded, even if ``df`` has changed since.
    """
    spark = df.sparkSession
    if not committed_batches(spark, path):
        append_batch(df, path)
    return read_batches(spark, path, df.schema)


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All committed batches of a table; an empty frame with ``schema`` when there are none."""
    done = committed_batches(spark, table)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/batch={b:06d}" for b in done])


def read_latest_batch(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest committed batch of a table that stores whole versions (empty when none)."""
    done = committed_batches(spark, table)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/batch={done[-1]:06d}")


def read_manifest(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The manifests of all committed batches (empty when there are none)."""
    done = committed_batches(spark, table)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/_manifest/batch={b:06d}" for b in done])


def replace_table(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return that version.

    Earlier versions stay, so frames that still read them keep working and a
    write that stops part way changes nothing. When the rows equal those of the
    last version, that one is returned and the next write reuses the space.
    Writing in parallel is the default; ``single_file`` folds the output into
    one file for small tables that a person downloads.
    """
    batch = _write_version(df.repartition(1) if single_file else df, path)
    return df.sparkSession.read.schema(df.schema).parquet(_batch_path(path, batch))


def _write_version(df: DataFrame, path: str, parts: list[str] | None = None) -> int:
    """Write and commit ``df`` unless it equals the last batch with the same parts; returns the batch that holds it."""
    spark, commits = df.sparkSession, _commits(df.sparkSession, path)
    batch, seen, row = commits[-1].batch + 1 if commits else 0, Observation(), F.xxhash64(*df.columns)
    low = F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF)))  # tells apart rows that cancel out in the exclusive or
    seen_rows = df.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("all"), low.alias("low"))
    seen_rows.write.mode("overwrite").parquet(_batch_path(path, batch))
    digest = f"{seen.get['n']}.{seen.get['all']}.{seen.get['low']}.{df.schema.simpleString()}"
    last = next((c for c in reversed(commits) if c.parts == parts), None)
    replaced = last and parts and any(set(c.parts or ()) & set(parts) for c in commits if c.batch > last.batch)
    if last and last.digest == digest and not replaced:
        return last.batch
    _commit(spark, path, batch, digest, parts)
    return batch


def replace_parts(df: DataFrame, path: str, column: str, values: list[object]) -> DataFrame:
    """Replace the parts of a table where ``column`` has one of ``values`` by ``df``, and return the whole table.

    Only the new rows are written; all other parts stay as they are.
    """
    _write_version(df, path, sorted(f"{column}={value}" for value in values))
    return read_parts(df.sparkSession, path, df.schema)


def read_parts(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The present content of a table: its newest version, or each part from the newest batch that has it.

    None when nothing was committed.
    """
    commits = _commits(spark, path)
    if not commits:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if commits[-1].parts is None:
        return reader.parquet(_batch_path(path, commits[-1].batch))
    newest = {part: commit.batch for commit in commits for part in commit.parts or ()}
    found = None
    for batch in sorted(set(newest.values())):
        column = next(part for part, own in newest.items() if own == batch).partition("=")[0]
        values = [part.partition("=")[2] for part, own in newest.items() if own == batch]
        rows = reader.parquet(_batch_path(path, batch)).where(F.col(column).cast("string").isin(values))
        found = rows if found is None else found.unionByName(rows)
    return found


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame with ``schema`` when it does not exist yet."""
    df = _read_or_none(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def append_new_rows(df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append to the table at ``path`` only rows whose ``key`` is not stored yet.

    Used by tracking tables: a rerun computes the same keys, finds them
    present and appends nothing.
    """
    spark = df.sparkSession
    existing = read_batches(spark, path, df.schema)
    fresh = df.join(existing.select(*key), key, "left_anti")
    if not fresh.isEmpty():
        append_batch(fresh, path)
    return read_batches(spark, path, df.schema)



def write_forecasts(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Replace the forecast table at ``path`` (the 14 forecast columns)."""
    from demandcast.schemas import FORECAST_COLUMNS

    return replace_table(df.select(*FORECAST_COLUMNS), path, single_file)


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Stored forecasts with the one shared 14-column schema, ``training_date`` included."""
    from demandcast.schemas import FORECAST_SCHEMA

    return read_latest_batch(spark, path, FORECAST_SCHEMA)


def write_evaluation(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Replace the evaluation table at ``path``."""
    from demandcast.schemas import EVALUATION_SCHEMA

    return replace_table(df.select(*EVALUATION_SCHEMA.fieldNames()), path, single_file)


def save_models(models: DataFrame, path: str) -> DataFrame:
    """Replace the model table at ``path``: one row of coefficients per series."""
    return replace_table(models, path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """The model table saved at ``path``."""
    from demandcast.schemas import MODEL_SCHEMA

    return read_latest_batch(spark, path, MODEL_SCHEMA)


def write_split(df: DataFrame, path: str, flag: str) -> None:
    """Write ``df`` in one pass to the folders ``<flag>=true`` and ``<flag>=false`` under ``path``.

    Each task keeps a file open for either value, so no row has to be sorted first.
    """
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, "3")  # a third for rows without a value
    try:
        df.write.mode("overwrite").partitionBy(flag).parquet(path)
    finally:
        conf.set(key, before)


def write_checked(checked: DataFrame, path: str, flag: str = "valid") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write checked rows in one pass as two tables, ``<flag>=true`` and ``<flag>=false``, in a new folder under ``path``.

    Returns ``(all_rows, accepted, rejected)`` read back from storage, so the
    check runs once however the results are used afterwards.
    """
    spark = checked.sparkSession
    path = f"{path}/{uuid4().hex}"
    write_split(checked, path, flag)
    schema = T.StructType([f for f in checked.schema.fields if f.name != flag])
    accepted = read_or_empty(spark, f"{path}/{flag}=true", schema)
    rejected = read_or_empty(spark, f"{path}/{flag}=false", schema)
    everything = accepted.withColumn(flag, F.lit(True)).unionByName(rejected.withColumn(flag, F.lit(False)))
    return everything, accepted, rejected
