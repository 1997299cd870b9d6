"""Attribution, registry merges and keyed tables on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from questline import config
from questline.operators.components import connected_components
from questline.operators.registry import PLAYER, merge_registry_table
from questline.operators.upsert import (
    KEY_BUCKET,
    bucket_digits,
    in_partitions,
    keyed_upsert,
    read_mart,
    read_table,
    rebuild_game,
    refresh_mart,
    replace_rows,
    split_buckets,
    with_key_bucket,
)
from questline.plans import marts
from questline.session import new_run_path

T = dt.datetime


def _touches(spark, rows):
    """Made-up day rows: (player, day of January, source, campaign)."""
    rows = [("g", user, dt.date(2024, 1, day), source, campaign) for user, day, source, campaign in rows]
    return spark.createDataFrame(rows, "game_code string, user_id string, loaded_day date, media_source string, campaign string")


REGISTRY_DAYS = {
    1: [("u1", 1, "unknown", "a"), ("u2", 1, "net_a", "a"), ("u3", 1, "unknown", "a"), ("u5", 1, "unknown", "a")],
    2: [("u1", 2, "net_a", "b"), ("u2", 2, "net_b", "b"), ("u3", 2, "unknown", "b"), ("u4", 2, "x", "b"), ("u5", 2, "", "b")],
    3: [("u1", 3, "net_c", "c"), ("u3", 3, "net_d", "c"), ("u5", 3, "net_e", "c")],
}
REGISTRY_ROWS = {("u1", 2, "net_a", "b"), ("u2", 1, "net_a", "a"), ("u3", 3, "net_d", "c"), ("u4", 2, "x", "b"), ("u5", 2, "", "b")}
UPGRADED = {("u1", 1, 2, "a", "net_a", "b"), ("u3", 1, 3, "a", "net_d", "c"), ("u5", 1, 2, "a", "", "b")}


@pytest.mark.parametrize("loads", [[[1], [2], [2], [3], [1], [3]], [[1, 2, 3]], [[1], [2, 3], [2, 3]]])
def test_registry_upgrades_unknown_sources_once(spark, loads):
    path, log = new_run_path(spark, "registry"), new_run_path(spark, "upgrades")
    for days in loads:
        merge_registry_table(spark, path, _touches(spark, [row for day in days for row in REGISTRY_DAYS[day]]), log)
    stored, upgrades = read_table(spark, path).collect(), read_table(spark, log).collect()
    assert sorted((r.user_id, r.loaded_day.day, r.media_source, r.campaign) for r in stored) == sorted(REGISTRY_ROWS)
    assert sorted(
        (r.user_id, r.loaded_day.day, r.upgraded_day.day, r.previous_campaign, r.media_source, r.campaign) for r in upgrades
    ) == sorted(UPGRADED)


def _files(spark, path):
    return {row[0] for row in read_table(spark, path).select("_metadata.file_path").distinct().collect()}


def test_a_merge_rewrites_only_buckets_with_changed_players(spark):
    path = new_run_path(spark, "registry-buckets")
    merge_registry_table(spark, path, _touches(spark, [(f"u{i}", 1, "unknown", None) for i in range(200)]))
    assert split_buckets(spark, path, PLAYER, ("game_code", KEY_BUCKET), bucket_rows=50) == 1
    before = _files(spark, path)
    merge_registry_table(spark, path, _touches(spark, [(f"u{i}", 2, "unknown", None) for i in range(200)]))
    assert _files(spark, path) == before
    merge_registry_table(spark, path, _touches(spark, [("u7", 3, "net", None)]))
    assert len(before - _files(spark, path)) == 1
    assert read_table(spark, path).count() == 200


def test_buckets_split_as_a_table_grows(spark):
    path, key, layout = new_run_path(spark, "buckets"), ["game_code", "n"], ("game_code", KEY_BUCKET)
    rows = spark.range(400).select(F.lit("g").alias("game_code"), F.col("id").alias("n"), F.lit(0).alias("v"))
    keyed_upsert(spark, path, with_key_bucket(rows, key), key, layout)
    assert split_buckets(spark, path, key, layout, bucket_rows=1000) == 0
    assert split_buckets(spark, path, key, layout, bucket_rows=20) == 2 == bucket_digits(spark, path)
    keyed_upsert(spark, path, with_key_bucket(rows.limit(9).withColumn("v", F.lit(1)), key, 2), key, layout)
    stored = read_table(spark, path)
    assert sorted(r.n for r in stored.collect()) == list(range(400))
    assert stored.agg(F.sum("v")).first()[0] == 9


def test_upsert_reads_and_writes_only_changed_partitions(spark):
    path, schema = new_run_path(spark, "partitions"), "game_code string, day date, n int"
    days = [dt.date(2024, 1, d) for d in range(1, 6)] + [None]
    keyed_upsert(spark, path, spark.createDataFrame([("g", d, 1) for d in days], schema), ["game_code", "day"], ("day",))
    before = _files(spark, path)
    keyed_upsert(spark, path, spark.createDataFrame([("g", d, 1) for d in days], schema), ["game_code", "day"], ("day",))
    assert _files(spark, path) == before
    keyed_upsert(spark, path, spark.createDataFrame([("g", days[0], 1), ("g", days[1], 2), ("g", None, 2)], schema), ["game_code", "day"], ("day",))
    assert len(before - _files(spark, path)) == 2
    touched = read_table(spark, path).filter(in_partitions([Row(day=days[1]), Row(day=None)], ("day",)))
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "PartitionFilters: [" in plan
    assert sorted((r.n for r in touched.collect())) == [2, 2]


def test_replaced_rows_may_empty_a_partition(spark):
    path, schema = new_run_path(spark, "emptied"), "game_code string, account string, device string"
    rows = spark.createDataFrame([("g", "a", "1"), ("g", "a", "2"), ("h", "a", "1"), ("g:x", "b", "1")], schema)
    keyed_upsert(spark, path, rows, ["game_code", "account", "device"], ("game_code",))
    gone = spark.createDataFrame([("g", "a"), ("g:x", "b")], "game_code string, account string")
    replace_rows(spark, path, rows.filter("device = '2'"), gone, ["game_code", "account"], ("game_code",))
    assert sorted(tuple(r) for r in read_table(spark, path, rows.schema).collect()) == [("g", "a", "2"), ("h", "a", "1")]


def test_components_compute_their_edges_once(spark):
    nodes = spark.range(6)
    edges = nodes.select(F.lit("g").alias("group"), F.concat(F.lit("n"), "id").alias("src"), F.concat(F.lit("n"), F.col("id") % 3).alias("dst"))
    found = connected_components(edges)
    assert "Range (" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.node, r.component, r.component_size) for r in found.collect()} == {(f"n{i}", f"n{i % 3}", 2) for i in range(6)}


def test_fact_vip_level_example(spark):
    topups = spark.createDataFrame(
        [
            (1, 7, "g", 1, "ios", "p", T(2024, 1, 1, 9), None, "IAP", "Store", 20),
            (2, 7, "g", 1, "ios", "p", T(2024, 1, 1, 10), None, "IAP", "Store", 29),
            (2, 7, "g", 1, "ios", "p", T(2024, 1, 1, 10), None, "IAP", "Store", 29),
            (3, 7, "g", 1, "ios", "p", T(2024, 1, 2), None, "IAP", "Store", 1),
        ],
        "TransID long, AccountID long, GameCode string, OSType int, OsName string, PackageID string, TopupDate timestamp_ntz, "
        "TopupDesc string, PaymentType string, PaymentName string, TopupAmount long",
    )
    games = spark.createDataFrame([("g", [25000, 125000])], "game_code string, vip_thresholds array<long>")
    rows = marts.fact_vip_level(topups, games).orderBy("topup_date").collect()
    assert [(r.revenue_by_date, r.total_revenue, r.total_transaction, r.current_vip_level) for r in rows] == [
        (24500, 24500, 2, 0),
        (500, 25000, 3, 1),
    ]


def _logins(spark, rows):
    return spark.createDataFrame(rows, "account_id string, game_code string, os_type int, platform string, login_date date, number_login long")


def test_upsert_is_idempotent_and_keeps_other_rows(spark):
    spec = config.MARTS["fact_login"]
    path = new_run_path(spark, "upsert-test")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    keyed_upsert(spark, path, _logins(spark, [("a", "g", 1, "android", d1, 1), ("b", "g", 1, "android", d2, 1)]), spec.key, spec.partition_by)
    batch = _logins(spark, [("a", "g", 1, "android", d1, 5), ("a", "g", 1, "android", d1, 5), ("c", "h", 2, "ios", d1, 2)])
    for _ in range(2):
        keyed_upsert(spark, path, batch, spec.key, spec.partition_by)
    got = sorted(tuple(r) for r in read_mart(spark, path, marts.FACT_LOGIN_COLUMNS).collect())
    assert got == [("a", "g", 1, "android", d1, 5), ("b", "g", 1, "android", d2, 1), ("c", "h", 2, "ios", d1, 2)]


def test_refresh_touches_only_the_window(spark):
    spec = config.MARTS["fact_login"]
    path = new_run_path(spark, "refresh-test")
    old, inside, late = dt.date(2024, 1, 7), dt.date(2024, 1, 8), dt.date(2024, 1, 16)
    keyed_upsert(spark, path, _logins(spark, [("a", "g", 1, "android", old, 9), ("a", "g", 1, "android", inside, 9), ("z", "g", 1, "android", inside, 4)]), spec.key, spec.partition_by)
    truth = _logins(spark, [("a", "g", 1, "android", old, 1), ("a", "g", 1, "android", inside, 1), ("a", "g", 1, "android", late, 1)])
    for _ in range(2):
        refresh_mart(spark, path, truth, spec, dt.date(2024, 1, 15))
    got = sorted((r.account_id, r.login_date, r.number_login) for r in read_mart(spark, path, marts.FACT_LOGIN_COLUMNS).collect())
    assert got == [("a", old, 9), ("a", inside, 1), ("z", inside, 4)]


def test_rebuild_touches_one_game(spark):
    spec = config.MARTS["fact_login"]
    path = new_run_path(spark, "rebuild-test")
    d1 = dt.date(2024, 1, 1)
    keyed_upsert(spark, path, _logins(spark, [("a", "g", 1, "android", d1, 9), ("s", "g", 1, "android", d1, 9), ("b", "h", 1, "android", d1, 7)]), spec.key, spec.partition_by)
    rebuild_game(spark, path, _logins(spark, [("a", "g", 1, "android", d1, 1), ("b", "h", 1, "android", d1, 1)]), spec, "g")
    got = sorted((r.account_id, r.game_code, r.number_login) for r in read_mart(spark, path, marts.FACT_LOGIN_COLUMNS).collect())
    assert got == [("a", "g", 1), ("b", "h", 7)]


def test_components_match_brute_force(spark):
    edges = [("g", "a1", "d1"), ("g", "a2", "d1"), ("g", "a2", "b1"), ("g", "a3", "d3"), ("h", "a1", "d9"), ("g", "a4", "a4")]
    df = spark.createDataFrame(edges, "group string, src string, dst string")
    got = {(r.group, r.node): (r.component, r.component_size) for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for g, a, b in edges:
        ra, rb = find((g, a)), find((g, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {(g, n) for g, a, b in edges for n in (a, b)}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(m[1] for m in members[find(n)]), len(members[find(n)])) for n in nodes}
    assert got == expected
