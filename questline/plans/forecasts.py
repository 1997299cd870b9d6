"""Forecasts of what players will do, fitted on players whose outcome is known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.operators.lookup import bounded_broadcast
from questline.plans import marts
from questline.sources.tables import Tables

FIRST_WEEK = 7
LAST_DAY = 30
FOLDS = 5


def first_weeks(logins: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each player's first week (login days, payments, revenue) and what they paid from day 8 to day 30.

    Day 0 is the first login. The later revenue is NULL until day 30 has passed.
    """
    player = ["account_id", "game_code"]
    last = logins.agg(F.max("login_date")).first()[0]
    starts = marts.login_span(logins).select(*player, "regist_date")
    week_end = F.date_add("regist_date", FIRST_WEEK)
    active = logins.join(starts, player).filter(F.col("login_date") <= week_end)
    active = active.select(*player, "login_date").distinct().groupBy(*player).agg(F.count(F.lit(1)).alias("login_days"))
    early = F.col("topup_date") <= week_end
    late = ~early & (F.col("topup_date") <= F.date_add("regist_date", LAST_DAY))
    paid = transactions.join(starts, player).groupBy(*player).agg(
        F.sum(F.when(early, F.col("transaction"))).alias("payments"),
        F.sum(F.when(early, F.col("revenue"))).alias("revenue"),
        F.sum(F.when(late, F.col("revenue"))).alias("later"),
    )
    filled = starts.join(active, player).join(paid, player, "left").fillna(0, ["payments", "revenue", "later"])
    finished = F.date_add("regist_date", LAST_DAY) <= F.lit(last)
    return filled.withColumn("later", F.when(finished, F.col("later")).cast("long"))


def revenue_forecast(logins: DataFrame, transactions: DataFrame, folds: int = FOLDS) -> DataFrame:
    """What each player will pay from day 8 to day 30, judged by their first week.

    Payers are expected to go on in proportion to their first week's revenue, by how often
    they paid; others to pay the average of players who logged in on as many days. Both
    rates come from players of the other folds, so nobody's own outcome is used. Sums are
    whole numbers, which makes the forecast repeatable. Where no such player is known,
    payers are expected to pay the same again and others nothing.
    """
    players = first_weeks(logins, transactions)
    payer = F.col("payments") > 0
    players = players.withColumns(
        {
            "fold": F.pmod(F.xxhash64("account_id", "game_code"), F.lit(folds)),
            "payer": payer,
            "group": F.when(payer, F.least("payments", F.lit(3))).otherwise(F.least("login_days", F.lit(4))),
            "base": F.when(payer, F.greatest("revenue", F.lit(0))).otherwise(1).cast("long"),
        }
    )
    group = ["payer", "group"]
    known = players.filter(F.col("later").isNotNull()).groupBy(*group, "fold").agg(F.sum("later").alias("y"), F.sum("base").alias("x"))
    others = known.select(*group, F.col("fold").alias("left_out"), "y", "x")
    others = others.select(*group, "left_out", "y", "x", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"))
    rates = others.filter("fold <> left_out").groupBy(*group, "fold").agg((F.sum("y") / F.nullif(F.sum("x"), F.lit(0))).alias("rate"))
    rate = F.coalesce("rate", F.col("payer").cast("double"))
    return players.join(bounded_broadcast(rates), [*group, "fold"], "left").select(
        "account_id",
        "game_code",
        "regist_date",
        F.col("later").alias("actual_revenue"),
        F.greatest(F.col("base") * rate, F.lit(0.0)).alias("predicted_revenue"),
    )


def revenue_forecast_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return revenue_forecast(marts.fact_login(t.login_log), marts.fact_transaction(t.topups))
