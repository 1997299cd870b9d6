"""Operational tables: day-by-day incremental copies, full snapshots, cohorts.

Incremental copies pull one half-open day range [D, D+1) of a source (the
filter reaches the Parquet scan or the JDBC query) and upsert it by the
source's key, so repeated rows and reruns add nothing. The copy is partitioned
by the row's day, which a log row never changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.operators.upsert import keyed_upsert, read_table

INGEST_DAY = "ingest_day"


def day_range(rows: DataFrame, time_column: str, start: date | str, end: date | str) -> DataFrame:
    """Rows with ``start <= time < end`` (dates as midnight; any time of day counts)."""
    t = F.col(time_column)
    return rows.filter(
        (t >= F.lit(start).cast("date").cast("timestamp_ntz")) & (t < F.lit(end).cast("date").cast("timestamp_ntz"))
    )


def incremental_ingest(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    key: Sequence[str],
    time_column: str,
    start: date | str,
    end: date | str | None = None,
) -> None:
    """Upsert the rows of [start, end) (one day when ``end`` is None) by ``key``."""
    if end is None:
        end = (date.fromisoformat(str(start)) + timedelta(days=1)).isoformat()
    batch = day_range(source, time_column, start, end).withColumn(INGEST_DAY, F.to_date(F.col(time_column)))
    keyed_upsert(spark, table, batch, key, (INGEST_DAY,))


def read_ingested(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame | None:
    stored = read_table(spark, table)
    return None if stored is None else stored.select(*columns)


def jdbc_day(
    spark: SparkSession,
    url: str,
    table: str,
    time_column: str,
    day: date | str,
    properties: dict[str, str] | None = None,
    shard_by_year: bool = False,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 8,
) -> DataFrame:
    """One day of an operational table over JDBC, read in parallel when bounds are given.

    With ``shard_by_year`` the table name gets the day's year (``<table>_<yyyy>``).
    The day filter is pushed into the database query.
    """
    day = date.fromisoformat(str(day))
    name = f"{table}_{day.year}" if shard_by_year else table
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", partitions)
        )
    return day_range(reader.load(), time_column, day, day + timedelta(days=1))


def snapshot_ingest(view: DataFrame, table: str) -> None:
    """Replace the table with a full copy of an operational view of any schema."""
    view.write.mode("overwrite").parquet(table)
