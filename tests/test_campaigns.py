"""Campaign reports on hand-worked rows. All ids, payments and logins are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from questline.plans import campaigns, marts
from questline.sources.tables import Tables

DAY = dt.date(2024, 1, 1)
REGISTRY = "game_code string, install_id string, user_id string"


def _day(n):
    return DAY + dt.timedelta(n)


def test_a_device_is_retained_once_however_many_players_return(spark):
    first = dt.datetime(2024, 1, 1, 23, 59)
    devices = spark.createDataFrame(
        [("g", "d1", first, "net", "c"), ("g", "d2", first, "net", "c"), ("g", "d3", first, None, "nan"), ("h", "d1", first, "net", "c")],
        "game_code string, install_id string, first_touch_time timestamp_ntz, media_source string, campaign string",
    )
    registry = spark.createDataFrame([("g", "d1", "1"), ("g", "d1", "2"), ("g", "d2", "3"), ("g", "gone", "4")], REGISTRY)
    logins = [("1", "g", 1), ("2", "g", 1), ("2", "g", 7), ("3", "g", 2), ("3", "h", 1), ("3", "g", 30), ("3", "g", 30), ("4", "g", 1)]
    logins = spark.createDataFrame([(a, g, _day(n)) for a, g, n in logins], "account_id string, game_code string, login_date date")
    found = campaigns.install_cohort_retention(devices, registry, logins).collect()
    assert sorted(map(tuple, found)) == [
        ("g", DAY, "", "unknown", 1, 0, 0, 0, 0),
        ("g", DAY, "net", "c", 2, 2, 1, 1, 1),
        ("h", DAY, "net", "c", 1, 0, 0, 0, 0),
    ]


def test_audience_leaves_out_ids_that_an_active_account_shares(spark):
    accounts = [("a", 20, 100), ("b", 14, 50), ("c", 13, 0), ("free", 40, 0), ("refund", 40, -5)]
    accounts = spark.createDataFrame(
        [(a, "g", _day(50 - gap), gap, revenue) for a, gap, revenue in accounts],
        "account_id string, game_code string, last_login_date date, days_inactive int, total_revenue long",
    )
    zeros = "00000000-0000-0000-0000-000000000000"
    devices = [("a", " AB-1 ", ""), ("a", "ab-1", zeros), ("b", "ab-1", None), ("b", "cd-2", "null"), ("c", "CD-2", "ef-3"), ("a", "", "EF-3"), ("b", None, "cd-2"), ("free", "gh-4", None), ("refund", "ij-5", None), ("never", "ab-1", None)]
    devices = spark.createDataFrame([(a, "g", g, i) for a, g, i in devices], "account_id string, game_code string, advertising_id string, idfa string")
    found = campaigns.retargeting_audience(accounts, devices).collect()
    assert sorted(map(tuple, found)) == [("g", "gaid", "ab-1", 2, 150, _day(36)), ("g", "idfa", "cd-2", 1, 50, _day(36))]


def test_shared_revenue_is_split_among_all_sources_on_the_way(spark):
    transactions = spark.createDataFrame(
        [("1", "g", 60), ("1", "g", 30), ("2", "g", 10), ("3", "g", -4), ("4", "g", 7)], "account_id string, game_code string, revenue long"
    )
    registry = spark.createDataFrame([("g", "d1", "1"), ("g", "d2", "2"), ("g", "d3", "3"), ("h", "d1", "4")], REGISTRY)
    devices = spark.createDataFrame([("g", "d1", "net"), ("g", "d2", ""), ("h", "d1", "net")], "game_code string, install_id string, media_source string")
    slots = ", ".join(f"contributor_{k}_media_source string" for k in (1, 2, 3))
    installs = spark.createDataFrame(
        [("g", "d1", "x", "", None), ("g", "d1", "x", "net", "y"), ("h", "d1", "z", None, None), ("g", "d2", None, None, None)],
        f"game_code string, install_id string, {slots}",
    )
    found = campaigns.multi_touch_revenue(transactions, registry, devices, installs).collect()
    assert sorted(map(tuple, found)) == [("g", "net", 1, 90, 30.0), ("g", "unknown", 3, 13, 13.0), ("g", "x", 1, 0, 30.0), ("g", "y", 1, 0, 30.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_over_whole_tables(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    revenue = {r.game_code: r.revenue for r in marts.fact_transaction(t.topups).groupBy("game_code").agg(F.sum("revenue").alias("revenue")).collect()}
    shared = campaigns.multi_touch_revenue_from_tables(spark, t.tables_dir).groupBy("game_code").agg(F.sum("main_revenue"), F.sum("shared_revenue"))
    for game, main, parts in shared.collect():
        assert main == revenue.pop(game) == pytest.approx(parts)
    assert not revenue
    cohorts = campaigns.install_cohort_retention_from_tables(spark, t.tables_dir)
    assert cohorts.agg(F.sum("installs")).first()[0] == t.app_installs.select("game_code", "install_id").distinct().count()
    audience = campaigns.retargeting_audience_from_tables(spark, t.tables_dir)
    assert audience.filter("accounts < 1 or total_revenue <= 0 or ad_id <> lower(trim(ad_id))").count() == 0
