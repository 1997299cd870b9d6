"""Stored event tables: twelve mobile and web tables by day, table and game.

A day is loaded with one job for the mobile exports and one for the web feed. Each
job parses a row's payload once, tags the row with its event table and writes all
tables of its source together, so the day is neither scanned nor parsed once per table.
The tables of a source share a folder and its columns; ``read_event_table`` gives one
table in its own columns.

A day's load replaces the folder of that day, so loading it again changes nothing.
Rows of games that are not set up to run on their platform are refused, which stops
no other game.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline import config
from questline.config import EventFamily
from questline.functions import clean
from questline.functions.payload import PAYLOAD_COLUMN, READ_PAYLOAD, parse_payload, top_level_field
from questline.operators.steps import run_together
from questline.operators.upsert import overwrite_partitions, read_or_empty, read_table
from questline.plans import audits, mobile, web
from questline.plans.mobile import EventTable, in_family
from questline.session import new_run_path
from questline.sources import landing
from questline.sources.tables import Tables

TABLE = "event_table"
MOBILE_TABLES: dict[str, EventTable] = {
    "mobile_logins": mobile.LOGINS,
    "mobile_purchases": mobile.PURCHASES,
    "mobile_levels": mobile.LEVELS,
    "mobile_vip_levels": mobile.VIP_LEVELS,
    "mobile_tutorials": mobile.TUTORIALS,
}
WEB_TABLES: dict[str, tuple[EventFamily, dict[str, str]]] = {
    "web_logins": (config.WEB_LOGIN, web.LOGIN_FIELDS),
    "web_purchases": (config.WEB_PURCHASE, web.PURCHASE_FIELDS),
    "web_levels": (config.WEB_LEVEL, web.WEB_FIVE),
    "web_vip_levels": (config.WEB_VIP_LEVEL, web.WEB_FIVE),
    "web_play_game": (config.WEB_PLAY_GAME, web.WEB_FIVE),
    "web_tutorials": (config.WEB_TUTORIAL, web.WEB_FIVE),
    "web_retention": (config.WEB_RETENTION, {}),
}


def runnable_on(games: DataFrame) -> set[tuple[str, str]]:
    """(game, platform) pairs whose configuration has what the platform's jobs need."""
    checked = audits.game_config_validation(games).filter("runnable").collect()
    return {(r.game_code, r.platform) for r in checked}


def runnable_rows(inapp: DataFrame, runnable: set[tuple[str, str]]) -> DataFrame:
    """Mobile rows of games that may run on the row's report platform."""
    allowed = F.lit(False)
    for platform in ("android", "ios"):
        codes = sorted(game for game, on in runnable if on == platform)
        allowed = allowed | ((F.col("report_platform") == platform) & F.col("game_code").isin(codes))
    return inapp.filter(allowed)


def runnable_web_games(games: DataFrame, runnable: set[tuple[str, str]]) -> DataFrame:
    return games.filter(F.col("game_code").isin(sorted(game for game, on in runnable if on == "web")))


def _tagged(rows: DataFrame, families: dict[str, EventFamily]) -> DataFrame:
    """One row per event table that a row belongs to, named in the column ``event_table``."""
    names = [F.when(in_family(F.col("event_name"), family), F.lit(name)) for name, family in families.items()]
    return rows.withColumn(TABLE, F.explode(F.array_compact(F.array(*names))))


def _read_field(payload: Column, name: str) -> Column:
    return payload[name]


def _fields(readers: dict[str, dict[str, tuple]]) -> dict[str, Column]:
    """Payload columns of all tables; a column is NULL in tables that lack it.

    ``readers`` gives for each table its columns, each as the function that reads it from
    the payload and that function's arguments. Tables that read a column alike share it.
    """
    alike: dict[str, dict[tuple, list[str]]] = {}
    for table, columns in readers.items():
        for name, reader in columns.items():
            alike.setdefault(name, {}).setdefault(reader, []).append(table)
    out = {}
    for name, branches in alike.items():
        column = F.lit(None).cast("string")
        for (read, *arguments), tables in branches.items():
            column = F.when(F.col(TABLE).isin(tables), read(F.col(PAYLOAD_COLUMN), *arguments)).otherwise(column)
        out[name] = column
    return out


def mobile_table_rows(inapp: DataFrame) -> DataFrame:
    """Rows of all mobile event tables, each tagged with its table, from one pass over the exports."""
    families = {name: table.family for name, table in MOBILE_TABLES.items()}
    rows = _tagged(mobile.with_read_payload(mobile.event_rows(inapp, families.values())), families)
    readers = {
        name: {column: (_read_field, column) for column in table.fields}
        | {column: (_read_field, key) for column, key in table.top_level.items()}
        for name, table in MOBILE_TABLES.items()
    }
    parsed = clean.fill_text(rows).withColumnRenamed(READ_PAYLOAD, PAYLOAD_COLUMN)
    return parsed.withColumns(_fields(readers)).drop(PAYLOAD_COLUMN, "report_platform")


def web_table_rows(feed: DataFrame, games: DataFrame) -> DataFrame:
    """Rows of all web event tables, each tagged with its table, from one pass over the feed."""
    families = {name: family for name, (family, _) in WEB_TABLES.items()}
    rows = _tagged(web.with_web_game(feed, games), families)
    readers = {
        name: {column: (top_level_field, key) for column, key in fields.items()}
        for name, (_, fields) in WEB_TABLES.items()
    }
    parsed = clean.fill_text(rows).withColumn(PAYLOAD_COLUMN, parse_payload(F.col("event_value")))
    return parsed.withColumns(_fields(readers)).drop(PAYLOAD_COLUMN)


def store_event_tables(rows: DataFrame, path: str, day_column: str, day: date | None = None) -> None:
    """Store tagged rows by day, table and game.

    The folder of ``day`` is replaced whole. Without it the rows may span days, of
    which every table and game that has rows is replaced.
    """
    if day is None:
        overwrite_partitions(rows, path, (day_column, TABLE, "game_code"))
    else:
        overwrite_partitions(rows.drop(day_column), f"{path}/{day_column}={day}", (TABLE, "game_code"), dynamic=False)


def read_event_table(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """One stored event table in its own columns; None before the first load of its source."""
    stored = read_table(spark, path)
    if stored is None:
        return None
    if name in MOBILE_TABLES:
        columns = [*MOBILE_TABLES[name].columns, "export_date"]
    else:
        others = {column for _, fields in WEB_TABLES.values() for column in fields} - set(WEB_TABLES[name][1])
        columns = [c for c in stored.columns if c != TABLE and c not in others]
    return stored.filter(F.col(TABLE) == name).select(*columns)


def stored_event_counts(spark: SparkSession, mobile_path: str, web_path: str) -> DataFrame:
    """(event_table, game_code, day, rows) of every stored event table."""
    counts = spark.createDataFrame([], "event_table string, game_code string, day date, rows long")
    for path, day in ((mobile_path, "export_date"), (web_path, "dt")):
        stored = read_table(spark, path)
        if stored is not None:
            groups = stored.groupBy(TABLE, "game_code", F.col(day).cast("date").alias("day"))
            counts = counts.unionByName(groups.agg(F.count(F.lit(1)).alias("rows")))
    return counts


def event_table_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the event tables for every day of the exports and the feed, in order, and count what is stored.

    The inputs are first dealt into one folder per day. The rows of a day are then a filter on
    the day, which Spark turns into reading that folder alone. Days start in order; as each has
    its own folder, some run side by side.
    """
    t = Tables(spark, tables_dir)
    root = new_run_path(spark, "event-tables")
    runnable = runnable_on(t.games)
    web_games = runnable_web_games(t.games, runnable)

    def loads(source: DataFrame, day_column: str, name: str, staged: Callable[[DataFrame], DataFrame]) -> list:
        landing.copy_feed_days(source, f"{root}/landed-{name}", day_column=day_column)
        landed = read_or_empty(spark, f"{root}/landed-{name}", source.schema)
        rows = staged(landed)
        days = [day for (day,) in landed.select(day_column).distinct().collect() if day is not None]
        return [
            partial(store_event_tables, rows.filter(F.col(day_column) == day), f"{root}/{name}", day_column, day)
            for day in sorted(days)
        ]

    steps = loads(t.inapp_events, "export_date", "mobile", lambda rows: mobile_table_rows(runnable_rows(rows, runnable)))
    run_together(steps)
    run_together(loads(t.web_events, "dt", "web", lambda rows: web_table_rows(rows, web_games)))
    return stored_event_counts(spark, f"{root}/mobile", f"{root}/web")
