"""Access to the input tables of one data set.

Every job takes the folder that holds the input tables and names the tables it
reads; nothing else about the folder is assumed. Each table is one Parquet
dataset named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "inapp_events",
    "app_installs",
    "web_events",
    "login_log",
    "topups",
    "partner_reports",
    "cohort_exports",
    "games",
    "places",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy, named access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
