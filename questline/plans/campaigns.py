"""Reports that judge campaigns by the players they brought, and audiences for the next ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline import config
from questline.functions import clean
from questline.operators.upsert import overwrite_partitions, read_or_empty
from questline.plans import marts, mobile, players
from questline.session import new_run_path
from questline.sources.tables import Tables

RETENTION_DAYS = (1, 7, 30)
LAPSED_DAYS = 14


def install_cohort_retention(devices: DataFrame, registry: DataFrame, logins: DataFrame) -> DataFrame:
    """Devices of each install day, source and campaign whose players were back 1, 7 and 30 days later.

    ``devices`` are ``device_first_touch`` rows and ``logins`` ``fact_login`` rows. A device
    counts once for each day, however many of its players logged in.
    """
    device = ["game_code", "install_id"]
    installed = devices.select(
        *device,
        F.to_date("first_touch_time").alias("install_date"),
        F.coalesce("media_source", F.lit("")).alias("media_source"),
        clean.blank_to(F.col("campaign"), "unknown", config.BLANK_LABEL_VALUES).alias("campaign"),
    )
    players_of = registry.select(*device, F.col("user_id").alias("account_id"))
    users = players_of.join(installed.select(*device, "install_date"), device)
    # only the days that count are joined, so a player's whole login history never multiplies
    due = users.select("*", F.explode(F.array(*[F.lit(d) for d in RETENTION_DAYS])).alias("after")).withColumn(
        "login_date", F.date_add("install_date", F.col("after"))
    )
    back = due.join(logins, ["account_id", "game_code", "login_date"], "left_semi")
    returned = back.groupBy(*device).agg(*[F.max((F.col("after") == d).cast("int")).alias(f"d{d}") for d in RETENTION_DAYS])
    registered = players_of.select(*device).distinct().withColumn("registered", F.lit(1))
    rows = installed.join(registered, device, "left").join(returned, device, "left")
    return rows.groupBy("game_code", "install_date", "media_source", "campaign").agg(
        F.count(F.lit(1)).alias("installs"),
        F.count("registered").alias("registered"),
        *[F.coalesce(F.sum(f"d{d}"), F.lit(0)).cast("long").alias(f"retained_d{d}") for d in RETENTION_DAYS],
    )


def _ad_id(raw: Column) -> Column:
    """An advertising id in its common spelling; NULL for placeholders such as all zeros."""
    ad_id = F.lower(F.trim(raw))
    return F.when(~ad_id.rlike("^[0-]*$") & (ad_id != "null"), ad_id)


def retargeting_audience(accounts: DataFrame, devices: DataFrame, lapsed_days: int = LAPSED_DAYS) -> DataFrame:
    """Advertising ids of payers who stopped playing, without ids that an active account shares.

    ``accounts`` holds (account_id, game_code, last_login_date, days_inactive, total_revenue)
    of every account with a login, ``devices`` are ``fact_device`` rows. An id's accounts are
    counted in one aggregation that also tells whether any of them is active.
    """
    ids = F.array(
        F.struct(F.lit("gaid").alias("id_type"), _ad_id(F.col("advertising_id")).alias("ad_id")),
        F.struct(F.lit("idfa").alias("id_type"), _ad_id(F.col("idfa")).alias("ad_id")),
    )
    links = devices.select("account_id", "game_code", F.explode(ids).alias("id")).select("account_id", "game_code", "id.*")
    links = links.filter(F.col("ad_id").isNotNull()).distinct()
    active = F.col("days_inactive") < lapsed_days
    payer = ~active & (F.col("total_revenue") > 0)
    grouped = links.join(accounts, ["account_id", "game_code"]).groupBy("game_code", "id_type", "ad_id").agg(
        F.max(active).alias("shared"),
        F.count(F.when(payer, 1)).alias("accounts"),
        F.sum(F.when(payer, F.col("total_revenue"))).cast("long").alias("total_revenue"),
        F.max(F.when(payer, F.col("last_login_date"))).alias("last_login_date"),
    )
    return grouped.filter(~F.col("shared") & (F.col("accounts") > 0)).drop("shared")


def multi_touch_revenue(transactions: DataFrame, registry: DataFrame, devices: DataFrame, installs: DataFrame) -> DataFrame:
    """Revenue by media source: whole for a payer's main source, and in equal parts for all on the way.

    ``devices`` are ``device_first_touch`` rows, ``installs`` raw install exports. The path of
    an account has its main source and every contributor of its device, each once; a
    device's set of sources stays as small as the number of networks.
    """
    device = ["game_code", "install_id"]
    contributors = F.array(*[F.col(f"contributor_{slot}_media_source") for slot in (1, 2, 3)])
    touched = installs.select(*device, F.explode(contributors).alias("source")).filter(clean.has_text(F.col("source")))
    assists = touched.groupBy(*device).agg(F.collect_set("source").alias("assists"))
    payers = transactions.groupBy("account_id", "game_code").agg(F.sum("revenue").cast("long").alias("revenue"))
    of_account = registry.select("game_code", F.col("user_id").alias("account_id"), "install_id")
    main = clean.blank_to(F.col("media_source"), "unknown")
    rows = (
        payers.join(of_account, ["account_id", "game_code"], "left")
        .join(devices.select(*device, "media_source"), device, "left")
        .join(assists, device, "left")
        .select("game_code", "revenue", main.alias("main"), F.coalesce("assists", F.array().cast("array<string>")).alias("assists"))
        .withColumn("path", F.array_union(F.array("main"), "assists"))
    )
    shares = rows.select("game_code", "revenue", "main", F.size("path").alias("parts"), F.explode("path").alias("media_source"))
    return shares.groupBy("game_code", "media_source").agg(
        F.count(F.lit(1)).alias("payers"),
        F.sum(F.when(F.col("main") == F.col("media_source"), F.col("revenue")).otherwise(0)).cast("long").alias("main_revenue"),
        F.sum(F.col("revenue") / F.col("parts")).alias("shared_revenue"),
    )


def install_cohort_retention_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    registry = mobile.mobile_registrations(t.inapp_events, t.places)
    return install_cohort_retention(mobile.device_first_touch(t.app_installs), registry, marts.fact_login(t.login_log))


def retargeting_audience_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the audience by game, ready to hand each game's ids to the ad networks, and read it back."""
    t = Tables(spark, tables_dir)
    accounts = players.churned_users(t.login_log, marts.vip_tier_current(t.topups, t.games), gap_days=0)
    registry = mobile.mobile_registrations(t.inapp_events, t.places)
    audience = retargeting_audience(accounts, marts.fact_device(mobile.mobile_installs(t.app_installs, t.places), registry))
    path = new_run_path(spark, "audience")
    overwrite_partitions(audience, path, ("game_code",))
    return read_or_empty(spark, path, audience.schema)


def multi_touch_revenue_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    registry = mobile.mobile_registrations(t.inapp_events, t.places)
    devices = mobile.device_first_touch(t.app_installs)
    return multi_touch_revenue(marts.fact_transaction(t.topups), registry, devices, t.app_installs)
