"""What named players do in the app and on the web: play sessions, and payments after a return.

Both reports read the app's and the web's event tables together. Only player, time and a
few narrow columns are kept of an event, so payloads never reach a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline import config
from questline.functions import clean
from questline.functions.payload import with_payload_fields
from questline.operators.dedupe import distinct_count
from questline.plans import web
from questline.sources.tables import Tables, read_table

SESSION_GAP = "INTERVAL 30 MINUTES"
CREDIT_HOURS = 720

PLAYER = ["game_code", "user_id"]


def _row_marks(df: DataFrame) -> list[Column]:
    """Two hashes that tell different rows apart, NULLs included, in place of all their columns."""
    cells = [F.col(f"`{c}`") for c in df.columns]
    nulls = [c.isNull() for c in cells]
    return [F.xxhash64(*cells, *nulls).alias("mark_1"), F.xxhash64(F.lit(1), *cells, *nulls).alias("mark_2")]


def _named(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col("user_id").isin(list(config.INVALID_USER_IDS)) & F.col("time").isNotNull())


def app_activity(events: DataFrame, *columns: str) -> DataFrame:
    """(game_code, user_id, time, marks, columns) of app events that name a player."""
    rows = events.select("game_code", "report_platform", "event_value", F.col("event_time").alias("time"), *_row_marks(events), *columns)
    named = with_payload_fields(rows, ("user_id",), F.col("report_platform"))
    return _named(named.select(*PLAYER, "time", "mark_1", "mark_2", *columns))


def web_activity(feed: DataFrame, games: DataFrame, *columns: str) -> DataFrame:
    """The same of web events that belong to a game."""
    time = clean.seconds_text_to_timestamp(F.substring("event_time", 1, 19))
    rows = feed.select("bundle_id", "event_value", time.alias("time"), *_row_marks(feed), *columns)
    named = with_payload_fields(web.with_web_game(rows, games), (), "web", top_level={"user_id": "af_fid"})
    return _named(named.select(*PLAYER, "time", "mark_1", "mark_2", *columns))


def play_sessions(app: list[DataFrame], feed: list[DataFrame]) -> DataFrame:
    """Sessions of each player: events at most 30 minutes apart, app and web together.

    ``app`` and ``feed`` hold the activity of one table each; rows of a table that are equal
    in all columns are one event. Events of one half hour always share a session, so they
    are summed up first, partly before the shuffle. What is then put in order are a
    player's half hours, never all events of a very busy one.
    """
    tables = [(rows, "app") for rows in app] + [(rows, "web") for rows in feed]
    half_hour = [F.to_date("time").alias("day"), F.hour("time").alias("hour"), (F.minute("time") >= 30).alias("late")]
    parts = None
    for rows, side in tables:
        part = rows.distinct().groupBy(*PLAYER, *half_hour).agg(
            F.min("time").alias("start"),
            F.max("time").alias("end"),
            F.count(F.lit(1) if side == "app" else F.lit(None)).alias("app_events"),
            F.count(F.lit(1) if side == "web" else F.lit(None)).alias("web_events"),
        )
        parts = part if parts is None else parts.unionByName(part)
    totals = [F.min("start").alias("start"), F.max("end").alias("end"), *[F.sum(c).alias(c) for c in ("app_events", "web_events")]]
    halves = parts.groupBy(*PLAYER, "day", "hour", "late").agg(*totals)
    in_order = Window.partitionBy(*PLAYER).orderBy("start")
    breaks = F.col("start") > F.lag("end").over(in_order) + F.expr(SESSION_GAP)
    numbered = halves.withColumn("breaks", F.coalesce(breaks.cast("int"), F.lit(0))).withColumn("session", F.sum("breaks").over(in_order))
    return numbered.groupBy(*PLAYER, "session").agg(*totals).select(
        *PLAYER, F.col("start").alias("session_start"), F.col("end").alias("session_end"), "app_events", "web_events"
    )


def credited_payments(returns: DataFrame, payments: DataFrame, hours: int = CREDIT_HOURS) -> DataFrame:
    """(game_code, user_id, revenue, media_source, campaign) of payments made within ``hours`` of a return.

    Each payment goes to the player's latest return at or before it; of returns at the same
    time, to the first by source and campaign. A player's rows are put in order day by day,
    and days among themselves, so one very busy payer is shared among tasks.
    """
    touch = F.struct("time", F.struct("media_source", "campaign").alias("label"))
    label = F.min(F.struct("media_source", "campaign")).alias("label")
    latest = returns.groupBy(*PLAYER, "time").agg(label).select(*PLAYER, "time", "label.*").withColumn("touch", touch)
    rows = latest.select(*PLAYER, "time", "touch", F.lit(None).cast("long").alias("revenue"), F.lit(False).alias("paid")).unionByName(
        payments.select(*PLAYER, "time", F.lit(None).cast(latest.schema["touch"].dataType).alias("touch"), "revenue", F.lit(True).alias("paid"))
    )
    rows = rows.withColumn("day", F.to_date("time"))
    same_day = Window.partitionBy(*PLAYER, "day").orderBy("time", "paid")
    within = rows.withColumn("touch", F.last("touch", ignorenulls=True).over(same_day)).filter("paid")
    earlier_days = Window.partitionBy(*PLAYER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*PLAYER, "day").agg(F.max("touch").alias("last"))
    before = days.select(*PLAYER, "day", F.last("last", ignorenulls=True).over(earlier_days).alias("earlier"))
    credited = within.join(before, [*PLAYER, "day"]).withColumn("touch", F.coalesce("touch", "earlier"))
    recent = F.col("time") <= F.col("touch.time") + F.expr(f"INTERVAL {hours} HOURS")
    return credited.filter(recent).select(*PLAYER, "revenue", "touch.label.*")


def retargeting_revenue(returns: DataFrame, payments: DataFrame) -> DataFrame:
    """Players brought back by each retargeting campaign, and what they paid after it."""
    campaign = ["game_code", "media_source", "campaign"]
    labelled = returns.withColumns(
        {
            "media_source": clean.blank_to(F.col("media_source"), "unknown", ("", "null")),
            "campaign": clean.blank_to(F.col("campaign"), "unknown", config.BLANK_LABEL_VALUES),
        }
    ).select(*PLAYER, "time", "media_source", "campaign")
    per_player = credited_payments(labelled, payments).groupBy(*campaign, "user_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("revenue").alias("revenue")
    )
    paid = per_player.groupBy(*campaign).agg(
        F.count(F.lit(1)).alias("payers"), F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue")
    )
    reached = distinct_count(labelled, campaign, "user_id", "returned_players")
    return reached.join(paid, campaign, "left").fillna(0, ["payers", "payments", "revenue"])


def payments_by_time(topups: DataFrame, revenue_per_unit: int = config.REVENUE_PER_UNIT) -> DataFrame:
    """(game_code, user_id, time, revenue) of every payment, repeated rows counted once."""
    once = topups.select("TransID", "GameCode", "AccountID", "TopupDate", "TopupAmount").distinct()
    return once.select(
        F.col("GameCode").alias("game_code"),
        F.col("AccountID").cast("string").alias("user_id"),
        F.col("TopupDate").alias("time"),
        (F.coalesce("TopupAmount", F.lit(0)).cast("long") * revenue_per_unit).alias("revenue"),
    )


def play_sessions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return play_sessions(
        [app_activity(t.inapp_events), app_activity(read_table(spark, tables_dir, "retarget_events"))],
        [web_activity(t.web_events, t.games), web_activity(read_table(spark, tables_dir, "web_retarget_events"), t.games)],
    )


def retargeting_revenue_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    app = app_activity(read_table(spark, tables_dir, "retarget_events"), "media_source", "campaign")
    feed = web_activity(read_table(spark, tables_dir, "web_retarget_events"), t.games, "media_source", "campaign")
    return retargeting_revenue(app.unionByName(feed), payments_by_time(t.topups))
