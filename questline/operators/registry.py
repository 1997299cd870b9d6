"""Incremental maintenance of a user registry, some days at a time.

A registry holds one row per (game, player): the player's first attributed
touch, with the day that it was loaded. Days are merged in ascending order:

* a player not yet stored is inserted with the day's row;
* a stored row whose source is 'unknown' is replaced whole by a later day's row
  whose source is not 'unknown', which the upgrade log records;
* otherwise the stored row stays, so the first known touch is kept forever.

``registry_changes`` finds the rows to insert or replace by joining the days' rows to
four narrow columns of the registry. Only buckets with such rows are rewritten.
A day that is merged again finds its players stored for that day or later and changes
nothing. The log is written before the registry and is keyed by player, so a run that
stopped between the two writes the same log rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.operators.dedupe import first_per_key
from questline.operators.upsert import (
    KEY_BUCKET,
    bucket_digits,
    keyed_upsert,
    overwrite_partitions,
    read_table,
    replace_rows,
    with_key_bucket,
)
from questline.session import checkpoint_root

PLAYER = ("game_code", "user_id")
LOADED_DAY = "loaded_day"
PARTITIONS = ("game_code", KEY_BUCKET)
UNKNOWN = "unknown"
UPGRADE_COLUMNS = (*PLAYER, "loaded_day", "upgraded_day", "previous_campaign", "media_source", "campaign")


def _touch() -> F.Column:
    return F.struct(LOADED_DAY, "media_source", "campaign")


def registry_changes(stored: DataFrame | None, touches: DataFrame, key: Sequence[str] = PLAYER) -> DataFrame:
    """Rows that merging ``touches`` adds to the registry ``stored``, or puts in the place of others.

    ``touches`` has one row per player and day, the day in ``loaded_day``. The extra
    column ``replaced`` holds (loaded_day, media_source, campaign) of the row that a
    player had before, stored or merged on the way, and is NULL for an insert.
    """
    known = ~F.col("media_source").eqNullSafe(UNKNOWN)
    if stored is None:
        rows = touches.withColumn("_stored", F.lit(None).cast(touches.select(_touch().alias("t")).schema["t"].dataType))
    else:
        before = stored.select(*key, _touch().alias("_stored"))
        upgrades = (F.col("_stored.media_source") == UNKNOWN) & known & (F.col("_stored.loaded_day") < F.col(LOADED_DAY))
        rows = touches.join(before, list(key), "left").filter(F.col("_stored").isNull() | upgrades)
    first = F.first(_touch()).over(Window.partitionBy(*key).orderBy(LOADED_DAY))
    rows = rows.withColumn("_before", F.coalesce("_stored", first))
    chosen = first_per_key(rows, key, [(~known).cast("int").asc(), F.col(LOADED_DAY).asc()])
    replaced = F.when(F.col("_before.loaded_day") < F.col(LOADED_DAY), F.col("_before"))
    return chosen.select(*touches.columns, replaced.alias("replaced"))


def upgrades(changes: DataFrame) -> DataFrame:
    """Upgrade log rows of the changes that replaced an unknown source."""
    return changes.filter(F.col("replaced").isNotNull()).select(
        *PLAYER,
        F.col("replaced.loaded_day").alias("loaded_day"),
        F.col(LOADED_DAY).alias("upgraded_day"),
        F.col("replaced.campaign").alias("previous_campaign"),
        "media_source",
        "campaign",
    )


def merge_registry_table(spark: SparkSession, path: str, touches: DataFrame, log_path: str | None = None) -> None:
    """Merge day rows into the registry stored at ``path`` and log the upgrades at ``log_path``.

    Call ``upsert.split_buckets`` from time to time, for example once a day, to keep buckets small.
    """
    touches = with_key_bucket(touches, PLAYER, bucket_digits(spark, path))
    stored = read_table(spark, path, touches.schema)
    checkpoint_root(spark)
    changes = registry_changes(stored, touches).checkpoint(eager=True)
    if log_path is not None:
        logged = upgrades(changes)
        if not logged.isEmpty():
            keyed_upsert(spark, log_path, logged, PLAYER, ("upgraded_day",))
    rows = changes.drop("replaced")
    if stored is None:
        overwrite_partitions(rows, path, PARTITIONS)
    else:
        replace_rows(spark, path, rows, rows, PLAYER, PARTITIONS, stored)
