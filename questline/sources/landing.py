"""Landing partitions for exported reports and the web feed.

* Raw mobile reports land under ``<root>/game_code=…/report_platform=…/
  report_kind=…/traffic=…/export_date=…``. Re-landing a day overwrites only
  that day's partitions (dynamic partition overwrite), so a rerun never
  duplicates rows. Each row keeps its ``source_file``.
* Partner report deliveries land by (game, platform, delivery day).
* The web feed is copied day by day into a store partitioned by ``dt``.

Scans of one game or day name it in the path, so Spark lists and reads only the
matching folders.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.functions import clean
from questline.operators.layout import rebalanced
from questline.operators.upsert import with_text_partitions

IN_APP_EVENTS = "in_app_events"
INSTALLS = "installs"
RAW_REPORT_PARTITIONS = ("game_code", "report_platform", "report_kind", "traffic", "export_date")
PARTNER_PARTITIONS = ("game_code", "platform", "delivery_date")


def _overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    (
        rebalanced(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def land_raw_report(rows: DataFrame, root: str, report_kind: str) -> None:
    """Land export rows of one report kind; only the partitions present are replaced.

    Traffic is 'non-organic' when the row's traffic text says so, else 'organic'.
    """
    landed = rows.withColumns(
        {"report_kind": F.lit(report_kind), "traffic": clean.campaign_type(F.col("traffic"))}
    )
    _overwrite_partitions(landed, root, RAW_REPORT_PARTITIONS)


def read_landed_kind(
    spark: SparkSession,
    root: str,
    report_kind: str,
    game_code: str | None = None,
    export_date: date | str | None = None,
) -> DataFrame | None:
    """Landed rows of one report kind, of one game or export day if given (None when nothing has landed).

    Game and day are part of the path, so only their folders are listed.
    """
    folder = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    game = "game_code=*" if game_code is None else folder("game_code", game_code)
    day = "export_date=*" if export_date is None else f"export_date={export_date}"
    pattern = f"{root.rstrip('/')}/{game}/report_platform=*/report_kind={report_kind}/traffic=*/{day}"
    try:
        return with_text_partitions(spark.read.option("basePath", root), pattern)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def landed_partition_counts(spark: SparkSession, root: str, kinds: Sequence[str] = (IN_APP_EVENTS, INSTALLS)) -> DataFrame:
    """Rows per landed partition; reads only the partition columns."""
    parts = []
    for kind in kinds:
        landed = read_landed_kind(spark, root, kind)
        if landed is not None:
            parts.append(landed.select(*RAW_REPORT_PARTITIONS))
    rows = parts[0]
    for other in parts[1:]:
        rows = rows.unionByName(other)
    return rows.groupBy(*RAW_REPORT_PARTITIONS).agg(F.count(F.lit(1)).alias("rows")).select(
        "game_code",
        F.col("report_platform").alias("platform"),
        "report_kind",
        "traffic",
        "export_date",
        "rows",
    )


def scan_landing(
    spark: SparkSession,
    root: str,
    game_code: str | None = None,
    export_date: date | str | None = None,
    report_kind: str = IN_APP_EVENTS,
) -> DataFrame | None:
    """One export day of a game across platform and traffic folders.

    Rows are tagged with the path of the file they came from. A game or day
    given as None means all of them. Returns None when nothing has landed.
    """
    landed = read_landed_kind(spark, root, report_kind, game_code, export_date)
    if landed is None:
        return None
    return landed.select(
        "game_code",
        F.col("report_platform").alias("platform"),
        "traffic",
        "export_date",
        "install_id",
        "event_name",
        "event_time",
        F.col("_metadata.file_path").alias("file_path"),
    )


def land_partner_reports(reports: DataFrame, root: str) -> None:
    """Land partner report deliveries by (game, platform, delivery day), cells as text."""
    _overwrite_partitions(reports, root, PARTNER_PARTITIONS)


def landed_partner_counts(spark: SparkSession, root: str) -> DataFrame:
    landed = with_text_partitions(spark.read, root)
    return landed.groupBy(*PARTNER_PARTITIONS, "report_date").agg(F.count(F.lit(1)).alias("rows"))


def copy_feed_days(
    feed: DataFrame, store: str, days: Sequence[date | str] | None = None, day_column: str = "dt"
) -> None:
    """Copy feed days (all when ``days`` is None) into the store, one partition per day.

    Every column is copied whatever the schema; a rerun replaces the day.
    """
    rows = feed if days is None else feed.filter(F.col(day_column).isin([F.lit(d).cast("date") for d in days]))
    _overwrite_partitions(rows, store, (day_column,))


def read_feed_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored feed; days landed with extra columns are merged into one schema."""
    return spark.read.option("mergeSchema", "true").parquet(store)


def read_feed_day(spark: SparkSession, store: str, day: date | str) -> DataFrame | None:
    """One day of the stored feed, from its own folder (None when it has not landed)."""
    try:
        return spark.read.option("basePath", store).parquet(f"{store.rstrip('/')}/dt={day}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
