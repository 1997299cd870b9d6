"""Marts: daily facts, users, devices, installs and cohorts.

Each mart is a pure function of staged tables and returns rows in the mart's
column order (``config.MARTS`` holds keys, date columns and storage layout).
Storage — incremental refresh over the last eight days and full rebuilds of a
game — is handled by ``operators.upsert``.

Scale notes:

* Operational copies (``login_log``, ``topups``) are first reduced to one row
  per log or transaction id; that shuffle is on a unique id and spreads evenly
  even when one account holds a large share of the rows.
* Counts and sums then aggregate with map-side partial aggregation.
* Joins between facts and users are on (account, game) after both sides are
  aggregated to one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline import config
from questline.functions import clean
from questline.operators.dedupe import distinct_count, drop_copies, first_per_key
from questline.operators.lookup import bounded_broadcast
from questline.plans import mobile, web
from questline.sources.tables import Tables

FACT_LOGIN_COLUMNS = ("account_id", "game_code", "os_type", "platform", "login_date", "number_login")
FACT_TRANSACTION_COLUMNS = (
    "account_id",
    "game_code",
    "os_type",
    "platform",
    "package_id",
    "topup_date",
    "topup_desc",
    "payment_type",
    "payment_name",
    "revenue",
    "transaction",
)
FACT_VIP_COLUMNS = (
    "account_id",
    "game_code",
    "topup_date",
    "total_revenue",
    "revenue_by_date",
    "total_transaction",
    "transaction_by_date",
    "current_vip_level",
)
DIM_USER_COLUMNS = (
    "account_id",
    "game_code",
    "regist_date",
    "media_source",
    "campaign",
    "adset",
    "platform",
    "partner",
    "last_login_date",
    "is_paid",
    "first_purchase_date",
)
FACT_DEVICE_COLUMNS = (
    "account_id",
    "game_code",
    "install_id",
    "af_web_id",
    "platform",
    "advertising_id",
    "idfv",
    "idfa",
    "install_time",
)
INSTALL_MART_COLUMNS = ("game_code", "install_date", "media_source", "campaign", "adset", "platform", "install")
COHORT_COLUMNS = ("game_code", "cohort_date", "media_source", "campaign", "adset", "users", "cost", "average_ecpi")
ATTRIBUTION = ("media_source", "campaign", "adset", "platform", "partner")


# --------------------------------------------------------------------------
# Operational facts
# --------------------------------------------------------------------------


def unique_logins(login_log: DataFrame) -> DataFrame:
    """One row per LogID with the login's account text, game, OS code and day."""
    return drop_copies(login_log.select("LogID", "AccountID", "GameCode", "OSType", "LoginDate")).select(
        F.col("AccountID").cast("string").alias("account_id"),
        F.col("GameCode").alias("game_code"),
        F.col("OSType").alias("os_type"),
        F.to_date("LoginDate").alias("login_date"),
    )


def fact_login(login_log: DataFrame) -> DataFrame:
    """Distinct logins per account, game, OS code and day, with the platform name."""
    counts = unique_logins(login_log).groupBy("account_id", "game_code", "os_type", "login_date").agg(
        F.count(F.lit(1)).alias("number_login")
    )
    return counts.withColumn("platform", clean.platform_from_os_type(F.col("os_type"))).select(*FACT_LOGIN_COLUMNS)


def unique_topups(topups: DataFrame, revenue_per_unit: int = config.REVENUE_PER_UNIT) -> DataFrame:
    """One row per TransID with the fact keys and its revenue (NULL amount adds 0)."""
    tx = drop_copies(
        topups.select(
            "TransID", "AccountID", "GameCode", "OSType", "OsName", "PackageID", "TopupDate", "TopupDesc",
            "PaymentType", "PaymentName", "TopupAmount",
        )
    )

    def text(c: str):
        return F.coalesce(F.col(c), F.lit(""))

    return tx.select(
        F.col("AccountID").cast("string").alias("account_id"),
        F.col("GameCode").alias("game_code"),
        F.col("OSType").alias("os_type"),
        F.coalesce(F.lower(F.col("OsName")), F.lit("")).alias("platform"),
        text("PackageID").alias("package_id"),
        F.to_date("TopupDate").alias("topup_date"),
        text("TopupDesc").alias("topup_desc"),
        text("PaymentType").alias("payment_type"),
        text("PaymentName").alias("payment_name"),
        (F.coalesce(F.col("TopupAmount"), F.lit(0)).cast("long") * F.lit(revenue_per_unit).cast("long")).alias("revenue"),
    )


def fact_transaction(topups: DataFrame, revenue_per_unit: int = config.REVENUE_PER_UNIT) -> DataFrame:
    """Daily revenue and distinct transactions per account, game, package, payment and day."""
    keys = list(FACT_TRANSACTION_COLUMNS[:-2])
    return (
        unique_topups(topups, revenue_per_unit)
        .groupBy(*keys)
        .agg(F.sum("revenue").cast("long").alias("revenue"), F.count(F.lit(1)).alias("transaction"))
        .select(*FACT_TRANSACTION_COLUMNS)
    )


def daily_spend(topups: DataFrame, revenue_per_unit: int = config.REVENUE_PER_UNIT) -> DataFrame:
    """Revenue and transactions per account, game and purchase day.

    Equal to summing ``fact_transaction`` per day, computed straight from the
    deduplicated top-ups to save an aggregation.
    """
    return (
        unique_topups(topups, revenue_per_unit)
        .groupBy("account_id", "game_code", "topup_date")
        .agg(F.sum("revenue").cast("long").alias("revenue_by_date"), F.count(F.lit(1)).alias("transaction_by_date"))
    )


def with_vip_ladder(df: DataFrame, games: DataFrame) -> DataFrame:
    ladders = bounded_broadcast(games.select("game_code", "vip_thresholds"))
    return df.join(ladders, "game_code", "left")


def fact_vip_level(topups: DataFrame, games: DataFrame, revenue_per_unit: int = config.REVENUE_PER_UNIT) -> DataFrame:
    """Per purchase day: that day's and lifetime revenue and counts, and the tier reached.

    The running totals are a window per (account, game) over purchase days, so
    each window partition holds at most one row per calendar day.
    """
    daily = daily_spend(topups, revenue_per_unit)
    history = Window.partitionBy("account_id", "game_code").orderBy("topup_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = daily.withColumns(
        {
            "total_revenue": F.sum("revenue_by_date").over(history).cast("long"),
            "total_transaction": F.sum("transaction_by_date").over(history).cast("long"),
        }
    )
    tiers = with_vip_ladder(totals, games).withColumn(
        "current_vip_level", clean.vip_level(F.col("total_revenue"), F.col("vip_thresholds"))
    )
    return tiers.select(*FACT_VIP_COLUMNS)


def vip_tier_current(topups: DataFrame, games: DataFrame, revenue_per_unit: int = config.REVENUE_PER_UNIT) -> DataFrame:
    """Lifetime revenue, transactions, last purchase day and tier of each paying account."""
    totals = (
        daily_spend(topups, revenue_per_unit)
        .groupBy("account_id", "game_code")
        .agg(
            F.sum("revenue_by_date").cast("long").alias("total_revenue"),
            F.sum("transaction_by_date").cast("long").alias("total_transaction"),
            F.max("topup_date").alias("last_topup_date"),
        )
    )
    return with_vip_ladder(totals, games).select(
        "account_id",
        "game_code",
        "total_revenue",
        "total_transaction",
        "last_topup_date",
        clean.vip_level(F.col("total_revenue"), F.col("vip_thresholds")).alias("vip_level"),
    )


# --------------------------------------------------------------------------
# Users
# --------------------------------------------------------------------------


def login_span(logins: DataFrame) -> DataFrame:
    """First and last login day per (account, game) from ``fact_login`` rows."""
    return logins.groupBy("account_id", "game_code").agg(
        F.min("login_date").alias("regist_date"), F.max("login_date").alias("last_login_date")
    )


def first_purchases(transactions: DataFrame) -> DataFrame:
    """Earliest purchase day per (account, game) from ``fact_transaction`` rows."""
    return transactions.groupBy("account_id", "game_code").agg(F.min("topup_date").alias("first_purchase_date"))


def _finish_users(span: DataFrame, attribution: DataFrame, purchases: DataFrame) -> DataFrame:
    users = span.join(attribution, ["account_id", "game_code"], "left").join(
        purchases, ["account_id", "game_code"], "left"
    )
    labels = {c: clean.blank_to(F.col(c), "unknown") for c in ATTRIBUTION if c != "platform"}
    labels["platform"] = clean.blank_to(F.col("platform"), "other")
    return users.withColumns(labels).withColumn(
        "is_paid", F.when(F.col("first_purchase_date").isNotNull(), 1).otherwise(0).cast("int")
    ).select(*DIM_USER_COLUMNS)


def dim_user(logins: DataFrame, transactions: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per player with a login, attributed from the mobile registry.

    ``logins`` and ``transactions`` are ``fact_login`` and ``fact_transaction``
    rows; ``registry`` is the mobile registry (one row per game and player).
    """
    attribution = registry.select(F.col("user_id").alias("account_id"), "game_code", *ATTRIBUTION)
    return _finish_users(login_span(logins), attribution, first_purchases(transactions))


def is_web_game_codes(games: DataFrame) -> DataFrame:
    return games.filter(F.col("is_web") == 1).select("game_code")


def cross_platform_attribution(app_registry: DataFrame, web_registry: DataFrame) -> DataFrame:
    """Attribution per (game, player) resolved over app and web registry touches.

    If any touch is an 'af_registration', each label is the largest value over
    those touches; otherwise each label comes from the earliest touch (by
    second), ties going to the larger value. A player has at most one touch per
    registry, so the window and the aggregation share one shuffle on (game, player).
    """
    app = app_registry.select(
        "game_code",
        "user_id",
        "event_name",
        clean.truncate_to_seconds(F.col("event_time")).alias("touch_time"),
        *ATTRIBUTION,
    )
    web_rows = web_registry.select(
        "game_code",
        "user_id",
        "event_name",
        clean.seconds_text_to_timestamp(F.col("event_time")).alias("touch_time"),
        "media_source",
        "campaign",
        F.lit("unknown").alias("adset"),
        F.lit("web").alias("platform"),
        F.lit("unknown").alias("partner"),
    )
    touches = app.unionByName(web_rows).withColumn(
        "_first_time", F.min("touch_time").over(Window.partitionBy("game_code", "user_id"))
    )
    registration = F.col("event_name") == F.lit("af_registration")
    earliest = F.col("touch_time").eqNullSafe(F.col("_first_time"))
    grouped = touches.groupBy("game_code", "user_id").agg(
        F.max(registration.cast("int")).alias("_has_reg"),
        *[F.max(F.when(registration, F.col(c))).alias(f"_reg_{c}") for c in ATTRIBUTION],
        *[F.max(F.when(earliest, F.col(c))).alias(f"_first_{c}") for c in ATTRIBUTION],
    )
    picks = {c: F.when(F.col("_has_reg") == 1, F.col(f"_reg_{c}")).otherwise(F.col(f"_first_{c}")) for c in ATTRIBUTION}
    return grouped.select(F.col("user_id").alias("account_id"), "game_code", *[picks[c].alias(c) for c in ATTRIBUTION])


def dim_user_cross_platform(
    logins: DataFrame,
    transactions: DataFrame,
    app_registry: DataFrame,
    web_registry: DataFrame,
    games: DataFrame,
) -> DataFrame:
    """``dim_user`` for web-enabled games, attributed over app and web touches."""
    web_codes = bounded_broadcast(is_web_game_codes(games))
    span = login_span(logins.join(web_codes, "game_code", "left_semi"))
    app = app_registry.join(web_codes, "game_code", "left_semi")
    attribution = cross_platform_attribution(app, web_registry)
    return _finish_users(span, attribution, first_purchases(transactions))


# --------------------------------------------------------------------------
# Devices and installs
# --------------------------------------------------------------------------


def latest_install(installs: DataFrame) -> DataFrame:
    """The latest staged install row of each (game, device)."""
    return first_per_key(
        installs,
        ["game_code", "install_id"],
        [F.col(c).desc_nulls_last() for c in ("event_time", "advertising_id", "idfv", "idfa")],
    )


def fact_device(installs: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered players linked to the app device of their registry row.

    Devices are reduced to their latest install row before the join, so the
    join sees one row per device however often it was reinstalled.
    """
    devices = latest_install(installs).select(
        "game_code", "install_id", "advertising_id", "idfv", "idfa", F.col("event_time").alias("install_time")
    )
    players = registry.filter(clean.has_text(F.col("user_id"))).select(
        "game_code", "install_id", F.col("user_id").alias("account_id")
    )
    return (
        players.join(devices, ["game_code", "install_id"], "inner")
        .withColumns(
            {
                "af_web_id": F.lit(""),
                "platform": clean.platform_from_ids(F.col("advertising_id"), F.col("idfa"), F.col("idfv")),
            }
        )
        .select(*FACT_DEVICE_COLUMNS)
    )


def _null_text_to_empty(c: str):
    return F.when(F.col(c).isNull() | (F.col(c) == F.lit("null")), F.lit("")).otherwise(F.col(c))


def fact_device_cross_platform(app_devices: DataFrame, web_registry: DataFrame, games: DataFrame) -> DataFrame:
    """App devices of web-enabled games plus the browser of each web registry row.

    When both yield the same key, the later install time wins.
    """
    web_codes = bounded_broadcast(is_web_game_codes(games))
    app = app_devices.join(web_codes, "game_code", "left_semi")
    browsers = web_registry.join(web_codes, "game_code", "left_semi").filter(clean.has_text(F.col("user_id"))).select(
        F.col("user_id").alias("account_id"),
        "game_code",
        _null_text_to_empty("install_id").alias("install_id"),
        "af_web_id",
        F.lit("web").alias("platform"),
        _null_text_to_empty("advertising_id").alias("advertising_id"),
        _null_text_to_empty("idfv").alias("idfv"),
        _null_text_to_empty("idfa").alias("idfa"),
        clean.seconds_text_to_timestamp(F.col("event_time")).alias("install_time"),
    )
    rows = app.select(*FACT_DEVICE_COLUMNS).unionByName(browsers)
    key = list(config.MARTS["fact_device"].key)
    order = [F.col("install_time").desc_nulls_last(), F.col("platform").asc(), F.col("advertising_id").desc(), F.col("idfv").desc(), F.col("idfa").desc()]
    return first_per_key(rows, key, order).select(*FACT_DEVICE_COLUMNS)


def daily_install_rows(installs: DataFrame) -> DataFrame:
    """Staged installs with the install mart's cleaned labels and inferred platform."""
    return installs.select(
        "game_code",
        F.to_date("event_time").alias("install_date"),
        "media_source",
        clean.blank_to(F.col("campaign"), "unknown", config.BLANK_LABEL_VALUES).alias("campaign"),
        clean.blank_to(F.col("adset"), "unknown", config.BLANK_LABEL_VALUES).alias("adset"),
        clean.platform_from_ids(F.col("advertising_id"), F.col("idfa"), F.col("idfv")).alias("platform"),
        "install_id",
        "campaign_type",
    )


def daily_installs(installs: DataFrame) -> DataFrame:
    """Distinct installing devices per day, game, source, campaign, ad set and platform."""
    keys = list(INSTALL_MART_COLUMNS[:-1])
    return distinct_count(daily_install_rows(installs), keys, "install_id", "install").select(*INSTALL_MART_COLUMNS)


def marketing_cohorts(cohorts: DataFrame) -> DataFrame:
    """Cleaned cohort rows, one per (game, cohort day, source, campaign, ad set).

    ``cohorts`` are ``cohort_ingest`` rows. Organic sources label their
    campaign and ad set 'organic'; other blank labels become 'unknown'.
    """
    source = F.when(F.col("media_source") == F.lit("Organic"), F.lit("organic")).otherwise(F.col("media_source"))
    organic = F.col("media_source").isin("Organic", "organic")

    def label(c: str):
        return F.when(organic, F.lit("organic")).otherwise(clean.blank_to(F.col(c), "unknown", config.BLANK_LABEL_VALUES))

    def metric(c: str):
        return F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(0.0)).otherwise(F.col(c))

    rows = cohorts.select(
        "game_code",
        "cohort_date",
        source.alias("media_source"),
        label("campaign").alias("campaign"),
        label("adset").alias("adset"),
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
        metric("cost").alias("cost"),
        metric("average_ecpi").alias("average_ecpi"),
    ).distinct()
    key = list(config.MARTS["COHORT_MKT"].key)
    return first_per_key(rows, key, [F.col(c).desc() for c in ("users", "cost", "average_ecpi")]).select(*COHORT_COLUMNS)


# --------------------------------------------------------------------------
# Jobs over an input folder
# --------------------------------------------------------------------------


def fact_login_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_login(Tables(spark, tables_dir).login_log)


def fact_transaction_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_transaction(Tables(spark, tables_dir).topups)


def fact_vip_level_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fact_vip_level(t.topups, t.games)


def vip_tier_current_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return vip_tier_current(t.topups, t.games)


def dim_user_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    registry = mobile.mobile_registrations(t.inapp_events, t.places)
    return dim_user(fact_login(t.login_log), fact_transaction(t.topups), registry)


def dim_user_cross_platform_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dim_user_cross_platform(
        fact_login(t.login_log),
        fact_transaction(t.topups),
        mobile.mobile_registrations(t.inapp_events, t.places),
        web.web_registrations(t.web_events, t.games),
        t.games,
    )


def fact_device_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fact_device(mobile.mobile_installs(t.app_installs, t.places), mobile.mobile_registrations(t.inapp_events, t.places))


def fact_device_cross_platform_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    devices = fact_device(mobile.mobile_installs(t.app_installs, t.places), mobile.mobile_registrations(t.inapp_events, t.places))
    return fact_device_cross_platform(devices, web.web_registrations(t.web_events, t.games), t.games)


def daily_installs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return daily_installs(mobile.mobile_installs(t.app_installs, t.places))
