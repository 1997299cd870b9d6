"""Loading jobs: land exports, copy the feed, copy operational tables.

Each ``*_from_tables`` job loads the whole input folder into a fresh folder
under the shared checkpoint folder and returns what was stored, read back, so
the result shows exactly what a later job would read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.session import new_run_path
from questline.sources import landing, operational
from questline.sources.tables import Tables

LOGIN_COLUMNS = ("LogID", "AccountID", "GameCode", "OSType", "LoginDate")
TOPUP_COLUMNS = (
    "TransID",
    "AccountID",
    "GameCode",
    "OSType",
    "OsName",
    "PackageID",
    "TopupDate",
    "TopupDesc",
    "PaymentType",
    "PaymentName",
    "TopupAmount",
)


def land_raw_reports_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land both mobile report kinds and count the landed rows per partition."""
    t = Tables(spark, tables_dir)
    root = new_run_path(spark, "landing")
    landing.land_raw_report(t.inapp_events, root, landing.IN_APP_EVENTS)
    landing.land_raw_report(t.app_installs, root, landing.INSTALLS)
    return landing.landed_partition_counts(spark, root)


def land_partner_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every partner report delivery and count rows per delivery and report day."""
    root = new_run_path(spark, "partner-landing")
    landing.land_partner_reports(Tables(spark, tables_dir).partner_reports, root)
    return landing.landed_partner_counts(spark, root)


def feed_partition_copy_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy every feed day into the store and read the store back."""
    feed = Tables(spark, tables_dir).web_events
    store = new_run_path(spark, "feed-store")
    landing.copy_feed_days(feed, store)
    return landing.read_feed_store(spark, store).select(*feed.columns)


def _copy_operational(spark: SparkSession, rows: DataFrame, key: str, time_column: str, label: str, columns) -> DataFrame:
    """Upsert every day of the source by key, one day at a time, then read the copy back."""
    table = new_run_path(spark, label)
    days = rows.select(F.to_date(time_column).alias("day")).distinct().orderBy("day").collect()
    for row in days:
        operational.incremental_ingest(spark, rows, table, [key], time_column, row.day)
    stored = operational.read_ingested(spark, table, columns)
    return stored if stored is not None else rows.limit(0).select(*columns)


def login_incremental_ingest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    logins = Tables(spark, tables_dir).login_log
    return _copy_operational(spark, logins, "LogID", "LoginDate", "login-copy", LOGIN_COLUMNS)


def topup_incremental_ingest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    topups = Tables(spark, tables_dir).topups
    return _copy_operational(spark, topups, "TransID", "TopupDate", "topup-copy", TOPUP_COLUMNS)


def snapshot_ingest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the operational payment view into a warehouse table and read it back."""
    view = Tables(spark, tables_dir).topups
    table = new_run_path(spark, "topup-snapshot")
    operational.snapshot_ingest(view, table)
    return spark.read.parquet(table).select(*view.columns)


def landing_scan_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the in-app exports, then scan every game and export day back with file paths."""
    root = new_run_path(spark, "landing")
    landing.land_raw_report(Tables(spark, tables_dir).inapp_events, root, landing.IN_APP_EVENTS)
    return landing.scan_landing(spark, root)
