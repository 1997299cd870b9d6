"""Upgrades of the player registries, with touches of retargeting campaigns.

Players who came in through an unknown source get a known one when a later campaign
brings them back. Retargeting events are exported apart from the others, so both kinds
are read together here.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.operators.registry import LOADED_DAY, UPGRADE_COLUMNS, merge_registry_table
from questline.operators.steps import run_together
from questline.operators.upsert import overwrite_partitions, read_or_empty, read_table
from questline.plans import mobile, web
from questline.session import new_run_path
from questline.sources.tables import Tables, read_table as read_input

LOG_SCHEMA = (
    "game_code string, user_id string, loaded_day date, upgraded_day date, "
    "previous_campaign string, media_source string, campaign string"
)


def daily_touches(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Each player's best row of each day, for the app and the web registry, retargeting included."""
    t = Tables(spark, tables_dir)
    app = t.inapp_events.unionByName(read_input(spark, tables_dir, "retarget_events"), allowMissingColumns=True)
    feed = t.web_events.unionByName(read_input(spark, tables_dir, "web_retarget_events"), allowMissingColumns=True)
    return {"app": mobile.daily_touches(app, t.places), "web": web.daily_touches(feed, t.games)}


def merge_days(spark: SparkSession, touches: DataFrame, root: str) -> None:
    """Merge every day of ``touches`` in order into the registry and the upgrade log under ``root``.

    The day rows are stored by day first, so history is parsed and ranked once and each
    merge reads one small folder.
    """
    overwrite_partitions(touches, f"{root}/days", (LOADED_DAY,))
    stored = read_table(spark, f"{root}/days", touches.schema)
    days = [] if stored is None else [day for (day,) in stored.select(LOADED_DAY).distinct().collect() if day is not None]
    for day in sorted(days):
        merge_registry_table(spark, f"{root}/registry", stored.filter(F.col(LOADED_DAY) == day), f"{root}/upgrades")


def registry_upgrade_log_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose unknown source became known after the day that they were first stored."""
    root = new_run_path(spark, "registry-upgrades")
    touches = daily_touches(spark, tables_dir)
    run_together(partial(merge_days, spark, rows, f"{root}/{registry}") for registry, rows in touches.items())
    logs = [
        read_or_empty(spark, f"{root}/{registry}/upgrades", spark.createDataFrame([], LOG_SCHEMA).schema)
        .select(F.lit(registry).alias("registry"), *UPGRADE_COLUMNS)
        for registry in touches
    ]
    return logs[0].unionByName(logs[1])
