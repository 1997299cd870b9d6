"""Mobile report staging: installs, in-app event families and the user registry.

Inputs are the landed export tables: ``app_installs`` (one row per exported
install) and ``inapp_events`` (one row per exported in-app event). Each row
carries its landing attributes: game, report platform, traffic (organic or
non-organic) and export day.

Every job is a pure ``DataFrame → DataFrame`` function; ``*_from_tables``
functions read the input tables from a folder and apply it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline import config
from questline.config import EventFamily
from questline.functions import clean
from questline.functions.geo import clean_geo
from questline.functions.payload import READ_PAYLOAD, read_payload, with_payload_fields
from questline.operators.dedupe import ascending, drop_copies, first_per_key
from questline.operators.registry import LOADED_DAY
from questline.sources.tables import Tables


def in_family(event_name: Column, family: EventFamily) -> Column:
    """Exact, case-sensitive match on a family's names or its prefix."""
    cond = F.lit(False)
    if family.names:
        cond = event_name.isin(list(family.names))
    if family.prefix:
        cond = cond | event_name.startswith(family.prefix)
    return cond


# --------------------------------------------------------------------------
# Payload fields and per-row normalisations
# --------------------------------------------------------------------------

PAYLOAD_FIELDS = ("user_id", "server_id", "character_id", "server_name", "mobile_carrier", "login_method")


def extract_payload_fields(inapp: DataFrame) -> DataFrame:
    """Six payload fields of every in-app event, read by the row's report platform."""
    rows = inapp.select(
        "game_code",
        "install_id",
        "event_name",
        "event_time",
        F.col("report_platform").alias("platform"),
        "event_value",
    )
    return with_payload_fields(rows, PAYLOAD_FIELDS, F.col("platform")).drop("event_value")


def normalized_attribution(inapp: DataFrame) -> DataFrame:
    """Attribution labels and first-touch priority of every in-app event row."""
    rows = inapp.select(
        "game_code",
        F.col("report_platform").alias("platform"),
        "export_date",
        "install_id",
        "event_time",
        "traffic",
        "media_source",
        "campaign",
        "adset",
    )
    return clean.normalize_attribution(rows).select(
        "game_code",
        "platform",
        "export_date",
        "install_id",
        "event_time",
        "campaign_type",
        "media_source",
        "campaign",
        "adset",
        F.col("priority").cast("int"),
    )


def carrier_names(inapp: DataFrame, installs: DataFrame) -> DataFrame:
    """Each raw carrier value across both exports with its normalized name and row count."""
    raw = inapp.select(F.col("carrier").alias("raw_carrier")).unionAll(
        installs.select(F.col("carrier").alias("raw_carrier"))
    )
    return (
        raw.groupBy("raw_carrier")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_carrier", clean.normalize_carrier(F.col("raw_carrier")).alias("carrier"), "rows")
    )


def geo_names(inapp: DataFrame, places: DataFrame) -> DataFrame:
    """Each distinct raw (country, state, region) with its cleaned names and row count.

    Rows are grouped first, so the clean-up joins run on the few distinct values.
    """
    grouped = inapp.groupBy(
        F.col("country_code").alias("raw_country_code"),
        F.col("state").alias("raw_state"),
        F.col("region").alias("raw_region"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    cleaned = clean_geo(
        grouped.withColumns(
            {"state": F.col("raw_state"), "country": F.col("raw_country_code"), "region": F.col("raw_region")}
        ),
        places,
        state="state",
        country="country",
        region="region",
    )
    return cleaned.select("raw_country_code", "raw_state", "raw_region", "state", "country", "region", "rows")


def platform_counts(installs: DataFrame, logins: DataFrame) -> DataFrame:
    """Rows per inferred platform: installs by ad ids, distinct logins by OS code."""
    by_ids = installs.select(
        F.lit("install").alias("kind"),
        clean.platform_from_ids(F.col("advertising_id"), F.col("idfa"), F.col("idfv")).alias("platform"),
    )
    by_os = drop_copies(logins.select("LogID", "OSType")).select(
        F.lit("login").alias("kind"), clean.platform_from_os_type(F.col("OSType")).alias("platform")
    )
    return by_ids.unionAll(by_os).groupBy("kind", "platform").agg(F.count(F.lit(1)).alias("rows"))


def event_family_counts(inapp: DataFrame) -> DataFrame:
    """Rows per (event family, game, export day); a row may fall in several families.

    One aggregation computes every family's count, then the counts are unpivoted.
    """
    name = F.col("event_name")
    conditions = {family.name: in_family(name, family) for family in config.MOBILE_FAMILIES}
    routed = F.lit(False)
    for cond in conditions.values():
        routed = routed | cond
    conditions["unrouted"] = ~routed
    sums = [F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(fam) for fam, cond in conditions.items()]
    counts = inapp.groupBy("game_code", "export_date").agg(*sums)
    return (
        counts.unpivot(["game_code", "export_date"], list(conditions), "family", "rows")
        .filter(F.col("rows") > 0)
        .select("family", "game_code", "export_date", "rows")
    )


# --------------------------------------------------------------------------
# Installs
# --------------------------------------------------------------------------

INSTALL_OUTPUT = ("game_code", "platform", "export_date") + config.INSTALL_COLUMNS


def clean_installs(installs: DataFrame, places: DataFrame) -> DataFrame:
    """Install rows with attribution, carrier and geography cleaned (before the fill)."""
    rows = installs.select(
        "game_code",
        F.col("report_platform").alias("platform"),
        "export_date",
        "traffic",
        *[c for c in config.INSTALL_COLUMNS],
    )
    rows = clean.normalize_attribution(rows).withColumn("carrier", clean.normalize_carrier(F.col("carrier")))
    return clean_geo(rows, places, state="state", country="country_code")


def mobile_installs(installs: DataFrame, places: DataFrame, keep_priority: bool = False) -> DataFrame:
    """One first-touch row per device in each daily export file.

    A file is (game, platform, traffic kind, export day). Known sources rank
    before unknown ones, then the earliest install, then the remaining columns.
    """
    rows = clean_installs(installs, places)
    rest = [c for c in INSTALL_OUTPUT if c not in ("game_code", "platform", "export_date", "install_id", "event_time", "campaign_type")]
    order = [F.col("priority").asc(), F.col("event_time").asc_nulls_first(), *ascending(rest)]
    firsts = first_per_key(rows, ["game_code", "platform", "campaign_type", "export_date", "install_id"], order)
    out = clean.fill_text(firsts.select(*INSTALL_OUTPUT, "priority"))
    return out if keep_priority else out.drop("priority")


def device_first_touch(installs: DataFrame) -> DataFrame:
    """Each device's first touch over all install exports of its game.

    One aggregation per (game, device) keeps the smallest (priority, time,
    labels) and counts the rows; it pre-aggregates before the shuffle, so a
    device that reinstalls constantly costs one row per input partition.
    """
    rows = clean.normalize_attribution(
        installs.select("game_code", "install_id", "event_time", "traffic", "media_source", "campaign", "adset")
    )
    best = F.min(
        F.struct(
            F.col("priority"),
            F.col("event_time"),
            F.col("campaign_type"),
            F.col("media_source"),
            F.col("campaign"),
            F.col("adset"),
        )
    ).alias("best")
    grouped = rows.groupBy("game_code", "install_id").agg(best, F.count(F.lit(1)).alias("install_rows"))
    return grouped.select(
        "game_code",
        "install_id",
        F.col("best.event_time").alias("first_touch_time"),
        F.col("best.campaign_type").alias("campaign_type"),
        F.col("best.media_source").alias("media_source"),
        F.col("best.campaign").alias("campaign"),
        F.col("best.adset").alias("adset"),
        "install_rows",
    )


# --------------------------------------------------------------------------
# In-app event families
# --------------------------------------------------------------------------

EVENT_OUTPUT = tuple(config.EVENT_HEADER_OVERRIDES.get(c, c) for c in config.MOBILE_EVENT_COLUMNS)


@dataclass(frozen=True)
class EventTable:
    """An event family with the payload fields its table adds to the 22 event columns.

    ``fields`` are read by report platform; ``top_level`` maps further columns to
    top-level payload keys.
    """

    family: EventFamily
    fields: tuple[str, ...]
    top_level: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        return ("game_code", *EVENT_OUTPUT, *self.fields, *self.top_level)


LOGINS = EventTable(config.MOBILE_LOGIN, ("user_id", "server_id", "character_id", "mobile_carrier", "login_method"))
PURCHASES = EventTable(
    config.MOBILE_PURCHASE,
    ("user_id", "server_id", "mobile_carrier", "server_name", "character_id"),
    {"package_id": "af_package_id", "order_id": "af_order_id"},
)
LEVELS = EventTable(config.MOBILE_LEVEL, ("user_id", "server_id", "mobile_carrier", "server_name", "character_id"))
VIP_LEVELS = EventTable(config.MOBILE_VIP_LEVEL, LEVELS.fields)
TUTORIALS = EventTable(
    config.MOBILE_TUTORIAL, ("user_id", "server_id", "mobile_carrier"), {"server_name": "af_server_name"}
)


EVENT_TABLES = (LOGINS, PURCHASES, LEVELS, VIP_LEVELS, TUTORIALS)


def with_read_payload(inapp: DataFrame) -> DataFrame:
    """Event rows with every payload field that staging, registry and validation take from them."""
    keys = sorted({key for table in EVENT_TABLES for key in table.top_level.values()})
    return read_payload(inapp, PAYLOAD_FIELDS, F.col("report_platform"), keys)


def _read_already(inapp: DataFrame) -> list[str]:
    return [READ_PAYLOAD] if READ_PAYLOAD in inapp.columns else []


def event_rows(inapp: DataFrame, families: Iterable[EventFamily]) -> DataFrame:
    """Rows of some event families with the 22 event columns under their standard names.

    The family filter comes before anything else, so the scan applies it. Payload fields
    that were read already are kept.
    """
    wanted = reduce(or_, [in_family(F.col("event_name"), family) for family in families])
    return inapp.filter(wanted).select(
        "game_code",
        "report_platform",
        "export_date",
        *[F.col(c).alias(config.EVENT_HEADER_OVERRIDES.get(c, c)) for c in config.MOBILE_EVENT_COLUMNS],
        *_read_already(inapp),
    )


def stage_mobile_events(inapp: DataFrame, table: EventTable, keep_export_date: bool = False) -> DataFrame:
    """Rows of one event table: its family with the event columns and payload fields."""
    rows = event_rows(inapp, [table.family])
    rows = with_payload_fields(rows, table.fields, F.col("report_platform"), top_level=table.top_level)
    return clean.fill_text(rows.select(*table.columns, *(["export_date"] if keep_export_date else [])))


def mobile_logins(inapp: DataFrame, **kw) -> DataFrame:
    return stage_mobile_events(inapp, LOGINS, **kw)


def mobile_purchases(inapp: DataFrame, **kw) -> DataFrame:
    return stage_mobile_events(inapp, PURCHASES, **kw)


def mobile_levels(inapp: DataFrame, **kw) -> DataFrame:
    return stage_mobile_events(inapp, LEVELS, **kw)


def mobile_vip_levels(inapp: DataFrame, **kw) -> DataFrame:
    return stage_mobile_events(inapp, VIP_LEVELS, **kw)


def mobile_tutorials(inapp: DataFrame, **kw) -> DataFrame:
    return stage_mobile_events(inapp, TUTORIALS, **kw)


# --------------------------------------------------------------------------
# User registry
# --------------------------------------------------------------------------

REGISTRY_OUTPUT = ("game_code", "user_id") + config.REGISTRY_COLUMNS + ("character_id",)


def registry_touches(inapp: DataFrame, places: DataFrame) -> DataFrame:
    """Registration-family rows with player id, cleaned attribution and places.

    Keeps ``priority`` and ``export_date`` for the first-touch choice.
    """
    raw_columns = [c for c in config.REGISTRY_COLUMNS if c != "campaign_type"]
    rows = inapp.filter(in_family(F.col("event_name"), config.MOBILE_REGISTRATION)).select(
        "game_code", "report_platform", "export_date", "traffic", *raw_columns, *_read_already(inapp)
    )
    rows = with_payload_fields(rows, ("user_id", "character_id"), F.col("report_platform"))
    rows = rows.filter(~F.col("user_id").isin(list(config.INVALID_USER_IDS)))
    rows = clean.normalize_attribution(rows).withColumn("carrier", clean.normalize_carrier(F.col("carrier")))
    rows = clean_geo(rows, places, state="state", country="country_code", region="region")
    return clean.fill_text(rows.select(*REGISTRY_OUTPUT, "priority", "export_date"))


def _registry_rest() -> list[str]:
    return [c for c in REGISTRY_OUTPUT if c not in ("game_code", "user_id", "event_time")]


def touch_order() -> list[Column]:
    """Best touch of a day first: a known source, then the earliest event, then the remaining columns."""
    unknown = (F.col("media_source") == F.lit("unknown")).cast("int")
    return [unknown.asc(), F.col("event_time").asc_nulls_first(), *ascending(_registry_rest())]


def daily_touches(inapp: DataFrame, places: DataFrame) -> DataFrame:
    """Each player's best touch of each export day, with the day as ``loaded_day``: what a daily merge adds."""
    touches = registry_touches(inapp, places)
    days = first_per_key(touches, ["game_code", "user_id", "export_date"], touch_order())
    return days.select(*REGISTRY_OUTPUT, F.col("export_date").alias(LOADED_DAY))


def mobile_registrations(inapp: DataFrame, places: DataFrame) -> DataFrame:
    """The registry after merging every export day in ascending order.

    Day by day, a new player is inserted with that day's best touch, and a
    stored 'unknown' source is replaced once by a later day's known touch. The
    stored row is therefore the best touch of the earliest day that had a known
    source, or of the first day if none had. Ordering all touches by (priority,
    export day, time, remaining columns) selects exactly that row, so the whole
    history merges in one shuffle on (game, player); ``operators.registry``
    applies the same rule one day at a time to a stored registry.
    """
    touches = registry_touches(inapp, places)
    order = [F.col("priority").asc(), F.col("export_date").asc(), F.col("event_time").asc_nulls_first(), *ascending(_registry_rest())]
    return first_per_key(touches, ["game_code", "user_id"], order).select(*REGISTRY_OUTPUT)


def user_first_touch(inapp: DataFrame, places: DataFrame) -> DataFrame:
    """The registry rebuilt from all history regardless of load order."""
    touches = registry_touches(inapp, places)
    order = [F.col("priority").asc(), F.col("event_time").asc_nulls_first(), *ascending(_registry_rest())]
    return first_per_key(touches, ["game_code", "user_id"], order).select(*REGISTRY_OUTPUT)


def column_names(tables: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """(table, header, standard name) for report headers; only in-app events
    rename the ad set id."""
    rows = []
    for table, names in tables.items():
        overrides = config.EVENT_HEADER_OVERRIDES if table == "inapp_events" else {}
        rows.extend((table, name, clean.standard_column_name(name, overrides)) for name in names)
    return rows


# --------------------------------------------------------------------------
# Jobs over an input folder
# --------------------------------------------------------------------------


def extract_payload_fields_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_payload_fields(Tables(spark, tables_dir).inapp_events)


def normalize_attribution_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_attribution(Tables(spark, tables_dir).inapp_events)


def normalize_carrier_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return carrier_names(t.inapp_events, t.app_installs)


def enrich_geo_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return geo_names(t.inapp_events, t.places)


def derive_platform_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return platform_counts(t.app_installs, t.login_log)


def route_events_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_family_counts(Tables(spark, tables_dir).inapp_events)


def standardize_columns_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = column_names({"inapp_events": t.inapp_events.columns, "app_installs": t.app_installs.columns})
    return spark.createDataFrame(rows, "source_table string, source_name string, standard_name string")


def mobile_installs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mobile_installs(t.app_installs, t.places)


def device_first_touch_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_first_touch(Tables(spark, tables_dir).app_installs)


def mobile_logins_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mobile_logins(Tables(spark, tables_dir).inapp_events)


def mobile_purchases_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mobile_purchases(Tables(spark, tables_dir).inapp_events)


def mobile_levels_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mobile_levels(Tables(spark, tables_dir).inapp_events)


def mobile_vip_levels_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mobile_vip_levels(Tables(spark, tables_dir).inapp_events)


def mobile_tutorials_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mobile_tutorials(Tables(spark, tables_dir).inapp_events)


def mobile_registrations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mobile_registrations(t.inapp_events, t.places)


def user_first_touch_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return user_first_touch(t.inapp_events, t.places)
