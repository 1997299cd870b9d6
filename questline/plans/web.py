"""Web feed staging: per-game event families and the web user registry.

The web feed (``web_events``) has an open schema: every job keeps all columns
it arrives with except the row index ``_c0`` and ``postal_code``. A row belongs
to the game whose ``web_bundle_id`` equals its ``bundle_id``; the game table is
joined as a size-checked broadcast, so the feed itself is never shuffled by the
staging jobs. Payload fields are top-level keys of ``event_value``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline import config
from questline.config import EventFamily
from questline.functions import clean
from questline.functions.payload import with_payload_fields
from questline.operators.dedupe import ascending, first_per_key
from questline.operators.lookup import bounded_broadcast
from questline.operators.registry import LOADED_DAY
from questline.plans.mobile import in_family
from questline.sources.tables import Tables

# Output column → top-level payload key.
WEB_FIVE = {
    "user_id": "af_fid",
    "mobile_carrier": "af_mobile_carrier",
    "character_id": "af_character_id",
    "server_id": "af_server_id",
    "server_name": "af_server_name",
}
LOGIN_FIELDS = {"user_id": "af_fid", "character_id": "af_character_id", "login_method": "af_login_method"}
PURCHASE_FIELDS = {
    "user_id": "af_fid",
    "character_id": "af_character_id",
    "server_id": "af_server_id",
    "server_name": "af_server_name",
    "package_id": "af_package_id",
}
REGISTRY_FIELDS = {"user_id": "af_fid", "character_id": "af_character_id", "sign_up_method": "af_signup_method"}


def web_games(games: DataFrame) -> DataFrame:
    """(game_code, web_bundle_id) of games with a web bundle."""
    return games.filter(F.col("web_bundle_id").isNotNull()).select("game_code", "web_bundle_id")


def with_web_game(web: DataFrame, games: DataFrame) -> DataFrame:
    """Keep rows of a game's web bundle and prepend that game's code."""
    bundles = bounded_broadcast(web_games(games))
    joined = web.join(bundles, web["bundle_id"] == bundles["web_bundle_id"], "inner")
    kept = [c for c in web.columns if c not in config.WEB_DROPPED_COLUMNS]
    return joined.select("game_code", *kept)


def stage_web_events(web: DataFrame, games: DataFrame, family: EventFamily, fields: dict[str, str]) -> DataFrame:
    """Rows of one event family of each web game, with payload fields added."""
    rows = with_web_game(web.filter(in_family(F.col("event_name"), family)), games)
    base = rows.columns
    rows = with_payload_fields(rows, (), "web", top_level=fields)
    return clean.fill_text(rows.select(*base, *fields))


def web_logins(web: DataFrame, games: DataFrame) -> DataFrame:
    return stage_web_events(web, games, config.WEB_LOGIN, LOGIN_FIELDS)


def web_purchases(web: DataFrame, games: DataFrame, event_names: tuple[str, ...] | None = None) -> DataFrame:
    family = config.WEB_PURCHASE if event_names is None else EventFamily("purchase", tuple(event_names))
    return stage_web_events(web, games, family, PURCHASE_FIELDS)


def web_levels(web: DataFrame, games: DataFrame) -> DataFrame:
    return stage_web_events(web, games, config.WEB_LEVEL, WEB_FIVE)


def web_vip_levels(web: DataFrame, games: DataFrame) -> DataFrame:
    return stage_web_events(web, games, config.WEB_VIP_LEVEL, WEB_FIVE)


def web_play_game(web: DataFrame, games: DataFrame) -> DataFrame:
    return stage_web_events(web, games, config.WEB_PLAY_GAME, WEB_FIVE)


def web_tutorials(web: DataFrame, games: DataFrame) -> DataFrame:
    return stage_web_events(web, games, config.WEB_TUTORIAL, WEB_FIVE)


def web_retention(web: DataFrame, games: DataFrame) -> DataFrame:
    return stage_web_events(web, games, config.WEB_RETENTION, {})


def web_registry_touches(web: DataFrame, games: DataFrame) -> DataFrame:
    """Registration-family rows of each web game; the empty user id is a player too."""
    return stage_web_events(web, games, config.WEB_REGISTRATION, REGISTRY_FIELDS)


def touch_order(columns: Sequence[str]) -> list[Column]:
    """Earliest touch first, by its time to the second, then by the remaining ``columns``."""
    rest = [c for c in columns if c not in ("game_code", "user_id")]
    return [F.substring("event_time", 1, 19).asc_nulls_first(), *ascending(rest)]


def daily_touches(web: DataFrame, games: DataFrame) -> DataFrame:
    """Each web player's earliest row of each feed day, with the day as ``loaded_day``: what a daily merge adds."""
    touches = web_registry_touches(web, games)
    return first_per_key(touches, ["game_code", "user_id", "dt"], touch_order(touches.columns)).withColumn(LOADED_DAY, F.col("dt"))


def web_registrations(web: DataFrame, games: DataFrame) -> DataFrame:
    """The web registry after merging every feed day in ascending order.

    Each day contributes its earliest row per player (first 19 characters of
    the event time, then the remaining columns). A new player is inserted; a
    stored 'unknown' source is replaced once by a later day's row whose source
    is not 'unknown'. The stored row is thus the day-best row of the earliest day
    whose day-best source is known, or of the first day if there is none: two
    window passes over all history (by player and day, then by player) instead
    of one merge per day. ``operators.registry`` merges one day at a time.
    """
    days = daily_touches(web, games)
    unknown = (F.col("media_source") == F.lit("unknown")).cast("int")
    return first_per_key(days, ["game_code", "user_id"], [unknown.asc(), F.col("dt").asc()]).drop(LOADED_DAY)


def _job(stage):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = Tables(spark, tables_dir)
        return stage(t.web_events, t.games)

    run.__name__ = f"{stage.__name__}_from_tables"
    run.__doc__ = f"{stage.__name__} over the web feed and game table of ``tables_dir``."
    return run


web_logins_from_tables = _job(web_logins)
web_purchases_from_tables = _job(web_purchases)
web_levels_from_tables = _job(web_levels)
web_vip_levels_from_tables = _job(web_vip_levels)
web_play_game_from_tables = _job(web_play_game)
web_tutorials_from_tables = _job(web_tutorials)
web_retention_from_tables = _job(web_retention)
web_registrations_from_tables = _job(web_registrations)
