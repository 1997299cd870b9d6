"""Keyed tables on Parquet: upsert, eight-day mart refresh and per-game rebuild.

A keyed table is a partitioned Parquet folder in which a batch row replaces the
stored row with the same key. An upsert rewrites only partitions with changes:

1. the batch is reduced to one row per key and stored in the checkpoint folder;
2. only the partitions the batch touches are read (their values filter the scan);
   batch rows that are already stored as they are drop out, so a batch that
   changes nothing writes nothing;
3. stored rows of the changed partitions whose key is in the batch are dropped;
   NULL counts as a value in all comparisons;
4. the survivors plus the batch are materialised with ``checkpoint()`` in the
   shared checkpoint folder, so the write below reads none of the files it
   replaces and a lost executor recomputes from the checkpoint, not the table;
5. the changed partitions are overwritten (dynamic partition overwrite).

Correctness requires that a key always lands in the same partition: partition
by columns that are part of the key (a date of the key, the game) or by a hash
bucket of the key (``with_key_bucket``). One writer per table is assumed.

A key bucket is named 'b' and the first hexadecimal digits of the key's hash. Tables start
without digits, with one bucket a game, and get a digit more once their buckets hold more
than ``BUCKET_ROWS`` rows on average (``split_buckets``), so the rows that one changed
key makes Spark rewrite stay bounded while a table grows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questline import config
from questline.config import MartSpec
from questline.operators.dedupe import first_per_key
from questline.operators.layout import rebalanced
from questline.session import checkpoint_root

KEY_BUCKET = "key_bucket"
BUCKET_ROWS = 2_000_000


def with_key_bucket(df: DataFrame, key: Sequence[str], digits: int = 0) -> DataFrame:
    """Add a stable hash bucket of the key for tables whose key has no date."""
    hashed = F.lpad(F.hex(F.xxhash64(*key)), 16, "0")
    return df.withColumn(KEY_BUCKET, F.concat(F.lit("b"), F.substring(hashed, 1, digits)))


def bucket_digits(spark: SparkSession, path: str) -> int:
    """Digits in the bucket names of the table at ``path``; none before its first load."""
    stored = read_table(spark, path, T.StructType([T.StructField(KEY_BUCKET, T.StringType())]))
    row = None if stored is None else stored.first()
    return 0 if row is None else len(row[0]) - 1


def split_buckets(
    spark: SparkSession, path: str, key: Sequence[str], partition_by: Sequence[str], bucket_rows: int = BUCKET_ROWS
) -> int:
    """Deal the table into 16 times as many buckets while they hold over ``bucket_rows`` rows on average.

    Returns the digits of its bucket names.
    """
    stored, digits = read_table(spark, path), bucket_digits(spark, path)
    if stored is None:
        return digits
    sizes = stored.groupBy(*partition_by).count().agg(F.avg("count")).first()
    wanted, average = digits, sizes[0] or 0
    while average > bucket_rows and wanted < 16:
        wanted, average = wanted + 1, average / 16
    if wanted > digits:
        checkpoint_root(spark)
        rows = with_key_bucket(stored.drop(KEY_BUCKET), key, wanted).checkpoint(eager=True)
        overwrite_partitions(rows, path, partition_by, dynamic=False)
    return wanted


def with_text_partitions(reader: DataFrameReader, paths: str | list[str]) -> DataFrame:
    """Read Parquet whose folder names hold codes, and keep those codes as text ('007' is not 7)."""
    paths = [paths] if isinstance(paths, str) else paths
    inferred = reader.parquet(*paths)
    declared = T.StructType(
        [T.StructField(f.name, T.StringType()) if f.name in config.TEXT_PARTITIONS else f for f in inferred.schema]
    )
    return inferred if declared == inferred.schema else reader.schema(declared).parquet(*paths)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a stored table, or None when it does not exist yet."""
    try:
        df = with_text_partitions(spark.read, path) if schema is None else spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return df if schema is None else df.select(*schema.fieldNames())


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table; one that does not exist yet has no rows."""
    stored = read_table(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def same_values(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Join condition on equal columns in which NULL equals NULL."""
    return reduce(and_, [left[c].eqNullSafe(right[c]) for c in columns])


def partition_folder(spark: SparkSession, column: str, value: object) -> str:
    """The folder name of one partition; Spark escapes some characters of a value in it."""
    folders = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return folders.getPartitionPathString(column, None if value is None else str(value))


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], dynamic: bool = True) -> None:
    """Write partitions of a table; with ``dynamic`` those that ``df`` has no rows for stay."""
    mode = "dynamic" if dynamic else "static"
    writer = rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def in_partitions(partitions: Sequence[Row], partition_by: Sequence[str]) -> Column:
    """Rows whose partition columns each hold a value of the given ones, for Spark to skip all other folders."""
    wanted = F.lit(True)
    for column in partition_by:
        values = {row[column] for row in partitions}
        known = F.col(column).isin(sorted(v for v in values if v is not None))
        wanted = wanted & (known | F.col(column).isNull() if None in values else known)
    return wanted


def replace_rows(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    gone: DataFrame,
    by: Sequence[str],
    partition_by: Sequence[str],
    stored: DataFrame | None = None,
) -> None:
    """Drop the stored rows that match ``gone`` on the columns ``by``, and add ``batch``.

    ``gone`` holds ``by`` and the partition columns; it covers the batch's partitions.
    Both are read several times, so pass checkpointed rows. A caller that has read the
    table already passes it as ``stored``, which saves listing its folders again.
    """
    partitions = gone.select(*partition_by).distinct().collect()
    if not partitions:
        return
    stored = read_table(spark, path, batch.schema) if stored is None else stored
    if stored is None:
        overwrite_partitions(batch, path, partition_by)
        return
    candidates = stored.filter(in_partitions(partitions, partition_by))
    if math.prod(len({row[column] for row in partitions}) for column in partition_by) > len(partitions):
        touched = F.broadcast(spark.createDataFrame(partitions, gone.select(*partition_by).schema))
        candidates = candidates.join(touched, same_values(candidates, touched, partition_by), "left_semi")
    matched = gone.select(*by)
    kept = candidates.join(matched, same_values(candidates, matched, by), "left_anti")
    checkpoint_root(spark)
    merged = kept.unionByName(batch).checkpoint(eager=True)
    overwrite_partitions(merged, path, partition_by)
    if gone is batch:
        return
    # an overwrite leaves a partition alone that gets no row, so one that lost its last row is emptied by name
    for partition in set(partitions) - set(merged.select(*partition_by).distinct().collect()):
        folder = "/".join(partition_folder(spark, column, partition[column]) for column in partition_by)
        batch.drop(*partition_by).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


def keyed_upsert(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: Sequence[str],
    partition_by: Sequence[str],
    order: Sequence[Column] | None = None,
) -> None:
    """Insert or replace ``batch`` rows by ``key``; other rows stay as they are.

    Inside the batch, the first row under ``order`` wins for a repeated key
    (any copy when rows with one key are identical).
    """
    key = list(key)
    batch = first_per_key(batch, key, order) if order else batch.dropDuplicates(key)
    stored = read_table(spark, path, batch.schema)
    if stored is None:
        overwrite_partitions(batch, path, partition_by)
        return
    checkpoint_root(spark)
    upsert_unique(spark, path, batch.checkpoint(eager=True), key, partition_by, stored)


def upsert_unique(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: Sequence[str],
    partition_by: Sequence[str],
    stored: DataFrame | None = None,
) -> None:
    """``keyed_upsert`` for checkpointed rows that have one row per key already."""
    stored = read_table(spark, path, batch.schema) if stored is None else stored
    if stored is None:
        overwrite_partitions(batch, path, partition_by)
        return
    partitions = batch.select(*partition_by).distinct().collect()
    touched = stored.filter(in_partitions(partitions, partition_by))
    changed = batch.join(touched, same_values(batch, touched, batch.columns), "left_anti").checkpoint(eager=True)
    replace_rows(spark, path, changed, changed, key, partition_by, stored)


def window_start(run_date: date | str, days: int = config.REFRESH_WINDOW_DAYS) -> Column:
    return F.date_sub(F.lit(run_date).cast("date"), days - 1)


def in_refresh_window(date_column: Column, run_date: date | str, days: int = config.REFRESH_WINDOW_DAYS) -> Column:
    """True for dates from D-(days-1) to D inclusive, compared as dates."""
    day = F.to_date(date_column)
    return day.between(window_start(run_date, days), F.lit(run_date).cast("date"))


def refresh_mart(
    spark: SparkSession,
    path: str,
    mart_rows: DataFrame,
    spec: MartSpec,
    run_date: date | str,
    days: int = config.REFRESH_WINDOW_DAYS,
    extra_rows: Column | None = None,
) -> None:
    """Recompute-and-upsert the last ``days`` days of a mart for run date D.

    ``mart_rows`` is the mart evaluated over all history; only its rows dated
    D-7..D (or selected by ``extra_rows``, e.g. users active in the window) are
    upserted, so older stored rows stay untouched and a rerun changes nothing.
    The mart is created on first use.
    """
    selected = in_refresh_window(F.col(spec.date_column), run_date, days)
    if extra_rows is not None:
        selected = selected | extra_rows
    rows = mart_rows.filter(selected)
    if KEY_BUCKET in spec.partition_by:
        rows = with_key_bucket(rows, spec.bucket_by, bucket_digits(spark, path))
    keyed_upsert(spark, path, rows, spec.key, spec.partition_by)


def rebuild_game(spark: SparkSession, path: str, mart_rows: DataFrame, spec: MartSpec, game_code: str) -> None:
    """Replace every stored row of one game with the mart over all history.

    The table is partitioned by game first, so only that game's folder is
    overwritten and every other game's rows stay byte for byte.
    """
    rows = mart_rows.filter(F.col("game_code") == F.lit(game_code))
    if KEY_BUCKET in spec.partition_by:
        rows = with_key_bucket(rows, spec.bucket_by, bucket_digits(spark, path))
    if read_table(spark, path) is None:
        overwrite_partitions(rows, path, spec.partition_by)
        return
    if spec.partition_by[0] != "game_code":
        raise ValueError(f"{spec.name} is not partitioned by game first")
    rest = [c for c in spec.partition_by if c != "game_code"]
    folder = partition_folder(spark, "game_code", game_code)
    writer = rebalanced(rows.drop("game_code"), rest).write.mode("overwrite")
    if rest:
        writer = writer.partitionBy(*rest)
    writer.parquet(f"{path.rstrip('/')}/{folder}")


def read_mart(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame | None:
    """A stored mart in its column order, without storage-only columns."""
    stored = read_table(spark, path)
    return None if stored is None else stored.select(*columns)
