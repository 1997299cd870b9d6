"""Player and acquisition reports built on the staged tables and marts.

Distinct counts go through ``operators.dedupe.distinct_count`` (shuffle on the
group and value first, then count), and per-player histories are reduced to
at most one row per player and day before any window, so a load-test account
or a QA device never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline import config
from questline.functions import clean
from questline.operators.dedupe import distinct_count, drop_copies
from questline.plans import marts, mobile, web
from questline.sources.tables import Tables

LAG_BUCKETS = (("negative", 0), ("<1h", 3600), ("1h-1d", 86400), ("1d-7d", 7 * 86400))
QUANTILES = (0.5, 0.9, 0.99)


def _count_and_distinct(rows: DataFrame, keys: list[str], value: str, flag: str | None = None) -> DataFrame:
    """Per group: distinct ``value`` overall and, when ``flag`` is given, among flagged rows."""
    pairs = rows.groupBy(*keys, value).agg(*([F.max(F.col(flag).cast("int")).alias("_flag")] if flag else []))
    aggs = [F.count(F.lit(1)).alias("_distinct")]
    if flag:
        aggs.append(F.sum("_flag").cast("long").alias("_flagged"))
    return pairs.filter(F.col(value).isNotNull()).groupBy(*keys).agg(*aggs)


def installs_by_country(installs: DataFrame) -> DataFrame:
    """Installing devices, and paid ones, per game, day and cleaned country name."""
    rows = installs.select(
        "game_code",
        F.to_date("event_time").alias("install_date"),
        F.col("country_code").alias("country"),
        "install_id",
        (F.col("campaign_type") == F.lit("non-organic")).alias("paid"),
    )
    counts = _count_and_distinct(rows, ["game_code", "install_date", "country"], "install_id", "paid")
    return counts.select(
        "game_code", "install_date", "country", F.col("_distinct").alias("installs"), F.col("_flagged").alias("paid_installs")
    )


def daily_active_users(login_log: DataFrame) -> DataFrame:
    """Distinct active accounts per game, day and platform, plus platform 'all'."""
    rows = login_log.select(
        F.col("GameCode").alias("game_code"),
        F.to_date("LoginDate").alias("login_date"),
        F.explode(F.array(clean.platform_from_os_type(F.col("OSType")), F.lit("all"))).alias("platform"),
        "AccountID",
    )
    return distinct_count(rows, ["game_code", "login_date", "platform"], "AccountID", "active_accounts")


def approx_daily_active_users(login_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of ``daily_active_users`` (one shuffle, no distinct set per group)."""
    rows = login_log.select(
        F.col("GameCode").alias("game_code"),
        F.to_date("LoginDate").alias("login_date"),
        F.explode(F.array(clean.platform_from_os_type(F.col("OSType")), F.lit("all"))).alias("platform"),
        "AccountID",
    )
    return rows.groupBy("game_code", "login_date", "platform").agg(
        F.approx_count_distinct("AccountID", rsd).cast("double").alias("active_accounts_estimate")
    )


def approx_daily_installs(installs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of ``daily_installs``."""
    keys = list(marts.INSTALL_MART_COLUMNS[:-1])
    return (
        marts.daily_install_rows(installs)
        .groupBy(*keys)
        .agg(F.approx_count_distinct("install_id", rsd).cast("double").alias("install_estimate"))
    )


def approx_revenue_quantiles(roster: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of lifetime revenue per paying account and game."""
    grouped = roster.groupBy("game_code").agg(
        F.percentile_approx("total_revenue", list(QUANTILES), accuracy).alias("_values"),
        F.count(F.lit(1)).alias("accounts"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_values").alias("value"))
    return grouped.select("game_code", F.explode(pairs).alias("_p"), "accounts").select(
        "game_code", F.col("_p.q").alias("q"), F.col("_p.value").cast("double").alias("value"), "accounts"
    )


def arpdau_daily(login_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Active accounts, payers, revenue and revenue per active account per game and day."""
    active = distinct_count(
        login_log.select(F.col("GameCode").alias("game_code"), F.to_date("LoginDate").alias("day"), "AccountID"),
        ["game_code", "day"],
        "AccountID",
        "active_accounts",
    )
    spend = transactions.groupBy("game_code", F.col("topup_date").alias("day"), "account_id").agg(
        F.sum("revenue").alias("revenue")
    )
    paid = spend.groupBy("game_code", "day").agg(
        F.count(F.lit(1)).alias("payers"), F.sum("revenue").cast("long").alias("revenue")
    )
    both = active.join(paid, ["game_code", "day"], "full_outer").fillna(0, ["active_accounts", "payers", "revenue"])
    arpdau = F.when(F.col("active_accounts") > 0, F.col("revenue") / F.col("active_accounts"))
    return both.select("game_code", "day", "active_accounts", "payers", "revenue", arpdau.cast("double").alias("arpdau"))


def latest_login_day(login_log: DataFrame):
    """The latest calendar day of any login (one aggregated value)."""
    return login_log.agg(F.max(F.to_date("LoginDate"))).first()[0]


def churned_users(login_log: DataFrame, roster: DataFrame, gap_days: int = 14) -> DataFrame:
    """Players whose last login is at least ``gap_days`` before the last day of the log."""
    as_of = latest_login_day(login_log)
    last = marts.unique_logins(login_log).groupBy("account_id", "game_code").agg(
        F.max("login_date").alias("last_login_date")
    )
    inactive = last.withColumn("days_inactive", F.datediff(F.lit(as_of), F.col("last_login_date")).cast("int")).filter(
        F.col("days_inactive") >= gap_days
    )
    return inactive.join(roster.select("account_id", "game_code", "total_revenue", "vip_level"), ["account_id", "game_code"], "left").select(
        "account_id",
        "game_code",
        "last_login_date",
        "days_inactive",
        F.coalesce(F.col("total_revenue"), F.lit(0).cast("long")).alias("total_revenue"),
        F.coalesce(F.col("vip_level"), F.lit(0)).alias("vip_level"),
    )


def install_to_registration_lag(registry: DataFrame) -> DataFrame:
    """Registry players per game, source and install-to-first-touch lag bucket."""
    micros = F.timestamp_diff("MICROSECOND", F.col("install_time"), F.col("event_time"))
    bucket = None
    for name, upper_seconds in LAG_BUCKETS:
        cond = micros < F.lit(upper_seconds * 1_000_000)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    bucket = bucket.otherwise(F.lit("7d+"))
    return registry.groupBy("game_code", "media_source", bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("users"))


def vip_tier_upgrades(vip_levels: DataFrame) -> DataFrame:
    """Purchase days on which a player's tier rose above the previous purchase day's."""
    history = Window.partitionBy("account_id", "game_code").orderBy("topup_date")
    previous = F.lag("current_vip_level", 1, 0).over(history)
    return (
        vip_levels.withColumn("from_level", previous.cast("int"))
        .filter(F.col("current_vip_level") > F.col("from_level"))
        .select("account_id", "game_code", "topup_date", "from_level", F.col("current_vip_level").alias("to_level"))
    )


def purchase_funnel(purchases: DataFrame) -> DataFrame:
    """Started, succeeded, failed and pending purchases and paying players per game, day and package."""
    keys = ["game_code", "day", "package_id"]
    rows = purchases.withColumn("day", F.to_date("event_time"))
    name = F.col("event_name")

    def steps(values):
        return F.sum(F.when(name.isin(list(values)), 1).otherwise(0)).cast("long")

    counts = rows.groupBy(*keys).agg(
        steps(config.FUNNEL_STARTS).alias("starts"),
        steps(config.FUNNEL_SUCCESSES).alias("successes"),
        steps(config.FUNNEL_FAILURES).alias("failures"),
        steps(config.FUNNEL_PENDING).alias("pending"),
    )
    payers = distinct_count(
        rows.filter(name.isin(list(config.FUNNEL_SUCCESSES)) & clean.has_text(F.col("user_id"))),
        keys,
        "user_id",
        "paying_players",
    )
    return counts.join(payers, keys, "left").fillna(0, ["paying_players"]).select(
        *keys, "starts", "successes", "failures", "pending", "paying_players"
    )


def level_progress(app_levels: DataFrame, web_levels: DataFrame) -> DataFrame:
    """Highest level, counted level events and last level day per player and game."""

    def levels(rows: DataFrame, prefix: str, day) -> DataFrame:
        number = F.regexp_extract(F.col("event_name"), "^" + prefix + "([0-9]+)$", 1)
        return rows.filter(clean.has_text(F.col("user_id")) & (number != F.lit(""))).select(
            "game_code", "user_id", number.try_cast("int").alias("level"), day.alias("day")
        )

    rows = levels(app_levels, config.MOBILE_LEVEL.prefix, F.to_date("event_time")).unionByName(
        levels(web_levels, config.WEB_LEVEL.prefix, F.substring("event_time", 1, 10).try_cast("date"))
    )
    return rows.filter(F.col("level").isNotNull()).groupBy("game_code", "user_id").agg(
        F.max("level").alias("max_level"),
        F.count(F.lit(1)).alias("level_events"),
        F.max("day").alias("last_level_day"),
    )


def server_daily_activity(payload_rows: DataFrame) -> DataFrame:
    """Events and distinct players per game, server and day."""
    keys = ["game_code", "server_id", "day"]
    rows = payload_rows.withColumn("day", F.to_date("event_time"))
    events = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))
    players = distinct_count(rows.filter(clean.has_text(F.col("user_id"))), keys, "user_id", "players")
    return events.join(players, keys, "left").fillna(0, ["players"]).select(*keys, "events", "players")


def tutorial_completion_by_source(users: DataFrame, app_tutorials: DataFrame, web_tutorials: DataFrame) -> DataFrame:
    """Players and tutorial finishers per game and acquisition source."""
    finished = (
        app_tutorials.select("game_code", F.col("user_id").alias("account_id"))
        .unionByName(web_tutorials.select("game_code", F.col("user_id").alias("account_id")))
        .distinct()
        .withColumn("_done", F.lit(1))
    )
    flagged = users.join(finished, ["account_id", "game_code"], "left")
    return flagged.groupBy("game_code", "media_source").agg(
        F.count(F.lit(1)).alias("users"), F.count("_done").alias("completed")
    )


def contributor_assists(installs: DataFrame) -> DataFrame:
    """Assisting touches and assisted devices per network and touch type."""
    slots = F.array(
        *[
            F.struct(
                F.col(f"contributor_{k}_media_source").alias("media_source"),
                F.coalesce(F.col(f"contributor_{k}_touch_type"), F.lit("")).alias("touch_type"),
            )
            for k in (1, 2, 3)
        ]
    )
    rows = installs.select("game_code", "install_id", F.explode(slots).alias("_slot")).select(
        "game_code", "install_id", "_slot.media_source", "_slot.touch_type"
    )
    rows = rows.filter(clean.has_text(F.col("media_source")))
    keys = ["game_code", "media_source", "touch_type"]
    assists = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("assists"))
    devices = distinct_count(rows, keys, "install_id", "installs_assisted")
    return assists.join(devices, keys, "left").fillna(0, ["installs_assisted"]).select(*keys, "assists", "installs_assisted")


def cross_platform_players(app_registry: DataFrame, web_registry: DataFrame) -> DataFrame:
    """Players in both registries of a game and the channel that reached them first."""
    app = app_registry.filter(clean.has_text(F.col("user_id"))).select(
        "game_code", "user_id", F.col("event_time").alias("app_time")
    )
    web_rows = web_registry.filter(clean.has_text(F.col("user_id"))).select(
        "game_code", "user_id", clean.seconds_text_to_timestamp(F.col("event_time")).alias("web_time")
    )
    both = app.join(web_rows, ["game_code", "user_id"])
    first = F.when(F.col("app_time") <= F.col("web_time"), F.lit("app")).otherwise(F.lit("web"))
    return both.select("game_code", "user_id", "app_time", "web_time", first.alias("first_channel"))


def login_days(logins: DataFrame) -> DataFrame:
    """Distinct (account, game, login day) from ``fact_login`` rows."""
    return logins.select("account_id", "game_code", "login_date").distinct()


def retention_by_source(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Day-1, day-7 and day-30 login retention of each registration-day cohort by source."""
    offsets = (
        users.select("account_id", "game_code", "regist_date")
        .join(login_days(logins), ["account_id", "game_code"])
        .withColumn("_offset", F.datediff("login_date", "regist_date"))
        .filter(F.col("_offset").isin(1, 7, 30))
        .groupBy("account_id", "game_code")
        .agg(*[F.max((F.col("_offset") == n).cast("int")).alias(f"_d{n}") for n in (1, 7, 30)])
    )
    cohorts = users.join(offsets, ["account_id", "game_code"], "left")
    return cohorts.groupBy("game_code", "regist_date", "media_source").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.coalesce(F.sum(f"_d{n}"), F.lit(0)).cast("long").alias(f"retained_d{n}") for n in (1, 7, 30)],
    )


def revenue_by_source_campaign(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Players, payers and lifetime revenue per game, source and campaign."""
    revenue = transactions.groupBy("account_id", "game_code").agg(F.sum("revenue").alias("_revenue"))
    joined = users.join(revenue, ["account_id", "game_code"], "left")
    return joined.groupBy("game_code", "media_source", "campaign").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("is_paid").cast("long").alias("payers"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("long").alias("revenue"),
    )


def ltv_by_cohort(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Cumulative revenue of each registration-day cohort at day 0, 7 and 30."""
    daily = transactions.groupBy("account_id", "game_code", "topup_date").agg(F.sum("revenue").alias("_revenue"))
    offsets = (
        users.select("account_id", "game_code", "regist_date")
        .join(daily, ["account_id", "game_code"])
        .withColumn("_offset", F.datediff("topup_date", "regist_date"))
        .groupBy("account_id", "game_code")
        .agg(*[F.sum(F.when(F.col("_offset") <= n, F.col("_revenue")).otherwise(0)).alias(f"_d{n}") for n in (0, 7, 30)])
    )
    cohorts = users.join(offsets, ["account_id", "game_code"], "left")
    return cohorts.groupBy("game_code", "regist_date", "media_source").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.coalesce(F.sum(f"_d{n}"), F.lit(0)).cast("long").alias(f"revenue_d{n}") for n in (0, 7, 30)],
    )


def first_purchase_lag(users: DataFrame) -> DataFrame:
    """Paying players per game, source and days from registration to first purchase."""
    return (
        users.filter(F.col("is_paid") == 1)
        .withColumn("lag_days", F.datediff("first_purchase_date", "regist_date").cast("int"))
        .groupBy("game_code", "media_source", "lag_days")
        .agg(F.count(F.lit(1)).alias("payers"))
    )


def top_spenders(topups: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` accounts of each game by lifetime revenue (ties: smaller account id)."""
    spend = (
        drop_copies(topups.select("TransID", "AccountID", "GameCode", "TopupAmount"))
        .groupBy(F.col("GameCode").alias("game_code"), "AccountID")
        .agg(
            F.sum(F.coalesce(F.col("TopupAmount"), F.lit(0)).cast("long") * config.REVENUE_PER_UNIT).cast("long").alias("revenue"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )
    rank = F.row_number().over(Window.partitionBy("game_code").orderBy(F.col("revenue").desc(), F.col("AccountID").asc()))
    return (
        spend.withColumn("spend_rank", rank)
        .filter(F.col("spend_rank") <= top)
        .select(
            "game_code",
            F.col("spend_rank").cast("int"),
            F.col("AccountID").cast("string").alias("account_id"),
            "revenue",
            "transactions",
        )
    )


def login_streaks(login_log: DataFrame) -> DataFrame:
    """Distinct login days, longest run of consecutive days and its first day per player."""
    days = marts.unique_logins(login_log).select("account_id", "game_code", "login_date").distinct()
    ordinal = F.row_number().over(Window.partitionBy("account_id", "game_code").orderBy("login_date"))
    runs = (
        days.withColumn("_run", F.date_sub(F.col("login_date"), ordinal - 1))
        .groupBy("account_id", "game_code", "_run")
        .agg(F.count(F.lit(1)).alias("_length"), F.min("login_date").alias("_start"))
    )
    best = runs.groupBy("account_id", "game_code").agg(
        F.sum("_length").cast("int").alias("login_days"),
        F.min(F.struct((-F.col("_length")).alias("neg_length"), F.col("_start").alias("start"))).alias("_best"),
    )
    return best.select(
        "account_id",
        "game_code",
        "login_days",
        (-F.col("_best.neg_length")).cast("int").alias("longest_streak"),
        F.col("_best.start").alias("streak_start"),
    )


# --------------------------------------------------------------------------
# Jobs over an input folder
# --------------------------------------------------------------------------


def _users_and_transactions(t: Tables):
    transactions = marts.fact_transaction(t.topups)
    logins = marts.fact_login(t.login_log)
    users = marts.dim_user(logins, transactions, mobile.mobile_registrations(t.inapp_events, t.places))
    return users, transactions, logins


def installs_by_country_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return installs_by_country(mobile.mobile_installs(t.app_installs, t.places))


def daily_active_users_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_users(Tables(spark, tables_dir).login_log)


def approx_daily_active_users_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_active_users(Tables(spark, tables_dir).login_log)


def approx_daily_installs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx_daily_installs(mobile.mobile_installs(t.app_installs, t.places))


def approx_revenue_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx_revenue_quantiles(marts.vip_tier_current(t.topups, t.games))


def arpdau_daily_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return arpdau_daily(t.login_log, marts.fact_transaction(t.topups))


def churned_users_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return churned_users(t.login_log, marts.vip_tier_current(t.topups, t.games))


def install_to_registration_lag_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return install_to_registration_lag(mobile.mobile_registrations(t.inapp_events, t.places))


def vip_tier_upgrades_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return vip_tier_upgrades(marts.fact_vip_level(t.topups, t.games))


def purchase_funnel_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_funnel(mobile.mobile_purchases(Tables(spark, tables_dir).inapp_events))


def level_progress_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return level_progress(mobile.mobile_levels(t.inapp_events), web.web_levels(t.web_events, t.games))


def server_daily_activity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return server_daily_activity(mobile.extract_payload_fields(Tables(spark, tables_dir).inapp_events))


def tutorial_completion_by_source_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    users, _, _ = _users_and_transactions(t)
    return tutorial_completion_by_source(users, mobile.mobile_tutorials(t.inapp_events), web.web_tutorials(t.web_events, t.games))


def contributor_assists_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contributor_assists(Tables(spark, tables_dir).app_installs)


def cross_platform_players_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cross_platform_players(
        mobile.mobile_registrations(t.inapp_events, t.places), web.web_registrations(t.web_events, t.games)
    )


def retention_by_source_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, _, logins = _users_and_transactions(Tables(spark, tables_dir))
    return retention_by_source(users, logins)


def revenue_by_source_campaign_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, transactions, _ = _users_and_transactions(Tables(spark, tables_dir))
    return revenue_by_source_campaign(users, transactions)


def ltv_by_cohort_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, transactions, _ = _users_and_transactions(Tables(spark, tables_dir))
    return ltv_by_cohort(users, transactions)


def first_purchase_lag_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, _, _ = _users_and_transactions(Tables(spark, tables_dir))
    return first_purchase_lag(users)


def top_spenders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_spenders(Tables(spark, tables_dir).topups)


def login_streaks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_streaks(Tables(spark, tables_dir).login_log)
