"""Player registries kept current while event rows stream in, however late they arrive.

A registry row is the best touch of a player's first day or, where that has an unknown
source, of the first later day with a known one. A late row can change a day's best
touch, or bring a day before the first. So the best touch of every player and day is
stored too, and the registry rows of a batch's players follow from those.

Both tables are keyed: a batch that comes again after a failure finds its rows stored
and changes nothing, and the result is the same in any order of arrival.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from questline.operators.dedupe import first_per_key
from questline.operators.registry import LOADED_DAY, PARTITIONS, PLAYER, UNKNOWN
from questline.operators.upsert import bucket_digits, in_partitions, read_or_empty, read_table, upsert_unique, with_key_bucket
from questline.session import checkpoint_root

REGISTRY_COLUMNS = (*PLAYER, LOADED_DAY, "upgraded", "media_source", "campaign")
REGISTRY_SCHEMA = "game_code string, user_id string, loaded_day date, upgraded boolean, media_source string, campaign string"


def registry_rows(days: DataFrame) -> DataFrame:
    """One row per player from the best touches of all of the player's days."""
    first_day = F.min(LOADED_DAY).over(Window.partitionBy(*PLAYER))
    unknown = F.col("media_source").eqNullSafe(UNKNOWN).cast("int")
    rows = days.withColumn("upgraded", F.col(LOADED_DAY) > first_day)
    return first_per_key(rows, PLAYER, [unknown.asc(), F.col(LOADED_DAY).asc()])


def merge_touches(spark: SparkSession, root: str, touches: DataFrame, order: Callable[[Sequence[str]], list[Column]]) -> None:
    """Fold day rows (one per player and ``loaded_day``) into the tables ``days`` and ``registry`` under ``root``.

    ``order`` names the order in which the best touch of a day comes first. Rows without a day don't count.
    """
    checkpoint_root(spark)
    days, columns = f"{root}/days", touches.columns
    dated = touches.filter(F.col(LOADED_DAY).isNotNull())
    batch = with_key_bucket(dated, PLAYER, bucket_digits(spark, days)).checkpoint(eager=True)
    partitions = batch.select(*PARTITIONS).distinct().collect()
    if not partitions:
        return
    stored = read_table(spark, days, batch.schema)
    if stored is not None:
        known = stored.filter(in_partitions(partitions, PARTITIONS)).join(batch.select(*PLAYER).distinct(), list(PLAYER), "left_semi")
        batch = first_per_key(known.unionByName(batch), [*PLAYER, LOADED_DAY], order(columns)).checkpoint(eager=True)
    upsert_unique(spark, days, batch, [*PLAYER, LOADED_DAY], PARTITIONS, stored)
    upsert_unique(spark, f"{root}/registry", registry_rows(batch).checkpoint(eager=True), PLAYER, PARTITIONS)


def player_registry_stream(
    spark: SparkSession,
    feeds: dict[str, T.StructType],
    day_rows: Callable[[DataFrame], DataFrame],
    order: Callable[[Sequence[str]], list[Column]],
    root: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge the event files that arrive in the folders ``feeds`` (with their schemas) into a registry under ``root``.

    ``day_rows`` turns event rows into each player's best touch of each day. Progress is kept under ``root`` too.
    """

    def arriving(folder: str, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(folder)

    events = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), [arriving(*feed) for feed in feeds.items()]
    )
    return (
        events.writeStream.foreachBatch(lambda batch, _: merge_touches(spark, root, day_rows(batch), order))
        .option("checkpointLocation", f"{root}/progress")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """The registry as merged so far."""
    return read_or_empty(spark, f"{root}/registry", spark.createDataFrame([], REGISTRY_SCHEMA).schema)
