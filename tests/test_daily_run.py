"""Stored tables with unusual codes and NULL dates, event tables, and the first days of a warehouse."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from questline import config
from questline.operators.upsert import keyed_upsert, read_table, rebuild_game
from questline.plans import events, marts, mobile, partner, run, web
from questline.session import new_run_path
from questline.sources import landing
from questline.sources.tables import Tables

DAYS = {
    "inapp_events": "export_date",
    "app_installs": "export_date",
    "web_events": "dt",
    "partner_reports": "delivery_date",
    "cohort_exports": "export_date",
    "login_log": "LoginDate",
    "topups": "TopupDate",
}


class UntilDay(Tables):
    """The input tables as they were at the end of one day."""

    def __init__(self, spark, tables_dir, last):
        super().__init__(spark, tables_dir)
        self.last = last

    def __getattr__(self, name):
        rows = super().__getattr__(name)
        return rows.filter(F.to_date(DAYS[name]) <= F.lit(self.last)) if name in DAYS else rows


def _rows(df):
    return sorted((repr(tuple(r)) for r in df.collect()))


def test_upsert_keeps_rows_of_a_null_partition(spark):
    path, schema = new_run_path(spark, "null-dates"), "game_code string, day date, n int"
    keyed_upsert(spark, path, spark.createDataFrame([("g", None, 1), ("h", None, 2)], schema), ["game_code", "day"], ("day",))
    keyed_upsert(spark, path, spark.createDataFrame([("g", None, 3)], schema), ["game_code", "day"], ("day",))
    assert {(r.game_code, r.day, r.n) for r in read_table(spark, path).collect()} == {("g", None, 3), ("h", None, 2)}


def test_codes_stay_text_and_odd_characters_find_their_folder(spark):
    spec, path = config.MARTS["fact_login"], new_run_path(spark, "codes")
    schema = "account_id string, game_code string, os_type int, platform string, login_date date, number_login long"
    day = dt.date(2024, 1, 1)
    rows = [("1", "007", 1, "android", day, 1), ("2", "a:b/c", 1, "android", day, 1), ("3", "a:b/c", 1, "android", day + dt.timedelta(1), 1)]
    keyed_upsert(spark, path, spark.createDataFrame(rows, schema), spec.key, spec.partition_by)
    rebuild_game(spark, path, spark.createDataFrame([rows[1][:5] + (9,)], schema), spec, "a:b/c")
    stored = {(r.game_code, r.account_id, r.number_login) for r in read_table(spark, path).collect()}
    assert stored == {("007", "1", 1), ("a:b/c", "2", 9)}


def test_landing_scan_reads_one_game_and_day(spark):
    root, day = new_run_path(spark, "landing"), dt.date(2024, 1, 1)
    rows = [(g, p, t, day + dt.timedelta(d), "i", "e", dt.datetime(2024, 1, 1)) for g in ("007", "7") for p in ("ios", "android") for t in ("organic", "non-organic") for d in (0, 1)]
    frame = spark.createDataFrame(rows, "game_code string, report_platform string, traffic string, export_date date, install_id string, event_name string, event_time timestamp_ntz")
    landing.land_raw_report(frame, root, landing.IN_APP_EVENTS)
    found = landing.scan_landing(spark, root, "007", day).collect()
    assert sorted((r.game_code, r.platform, r.traffic, r.export_date) for r in found) == sorted(
        ("007", p, t, day) for p in ("ios", "android") for t in ("organic", "non-organic")
    )
    assert landing.scan_landing(spark, root, "007", "2030-01-01") is None


def test_event_tables_refuse_games_and_replace_days(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    day = t.inapp_events.agg(F.min("export_date")).first()[0]
    inapp, feed = t.inapp_events.withColumn("export_date", F.lit(day)), t.web_events.withColumn("dt", F.lit(day))
    root = new_run_path(spark, "events")
    game = inapp.filter("event_name = 'af_login'").first().game_code
    games = t.games.withColumns({c: F.when(F.col("game_code") != game, F.col(c)) for c in ("android_app_id", "ios_app_id")})
    runnable = events.runnable_on(games)
    allowed, web_games = events.runnable_rows(inapp, runnable), events.runnable_web_games(games, runnable)
    # the first load holds other rows, which the day's reruns must replace
    for rows in (inapp.withColumn("game_code", F.lit("other")), allowed, allowed):
        events.store_event_tables(events.mobile_table_rows(rows), f"{root}/mobile", "export_date", day)
    events.store_event_tables(events.web_table_rows(feed, web_games), f"{root}/web", "dt", day)

    expected = {name: mobile.stage_mobile_events(allowed, table) for name, table in events.MOBILE_TABLES.items()}
    expected |= {name: web.stage_web_events(feed, web_games, *table) for name, table in events.WEB_TABLES.items()}
    counts = Counter()
    for name, rows in expected.items():
        stored = events.read_event_table(spark, f"{root}/{name.split('_')[0]}", name)
        assert set(stored.columns) >= set(rows.columns)
        assert _rows(stored.select(*rows.columns)) == _rows(rows), name
        counts.update((name, r.game_code, day) for r in rows.select("game_code").collect())
    found = events.stored_event_counts(spark, f"{root}/mobile", f"{root}/web").collect()
    assert {(r.event_table, r.game_code, r.day): r["rows"] for r in found} == counts
    assert counts and all(code != game for table, code, _ in counts if table.startswith("mobile"))


def test_event_table_load_counts_every_day(spark, data_root):
    folder = f"{data_root}/sf0.001"
    t, found = Tables(spark, folder), Counter()
    for r in events.event_table_load_from_tables(spark, folder).collect():
        found[r.event_table] += r["rows"]
    runnable = events.runnable_on(t.games)
    inapp, web_games = events.runnable_rows(t.inapp_events, runnable), events.runnable_web_games(t.games, runnable)
    expected = {name: mobile.stage_mobile_events(inapp, table).count() for name, table in events.MOBILE_TABLES.items()}
    expected |= {name: web.stage_web_events(t.web_events, web_games, *table).count() for name, table in events.WEB_TABLES.items()}
    assert found == Counter({name: n for name, n in expected.items() if n})


def test_first_days_one_by_one_equal_full_history(spark, data_root):
    tables_dir, wh = f"{data_root}/sf0.001", run.Warehouse(new_run_path(spark, "first-days"))
    days = run.data_days(Tables(spark, tables_dir))[:2]
    for day in days:
        run.run_day(spark, Tables(spark, tables_dir), wh, day)
    t = UntilDay(spark, tables_dir, days[-1])
    logins, payments = marts.fact_login(t.login_log), marts.fact_transaction(t.topups)
    expected = {
        "fact_login": logins,
        "fact_transaction": payments,
        "fact_vip_level": marts.fact_vip_level(t.topups, t.games),
        "COHORT_MKT": marts.marketing_cohorts(partner.cohort_ingest(t.cohort_exports)),
        "partners_by_date_report": partner.partner_daily_report(partner.partner_report_staging(t.partner_reports)),
    }

    def stored(name, like):
        table = read_table(spark, wh.path(name), like.schema)
        return _rows(table) if table is not None else []

    before = {name: stored(name, rows) for name, rows in expected.items()}
    assert before == {name: _rows(rows) for name, rows in expected.items()}
    counts = _rows(run.mart_row_counts(spark, wh))
    run.run_day(spark, Tables(spark, tables_dir), wh, days[-1])
    assert {name: stored(name, rows) for name, rows in expected.items()} == before
    assert _rows(run.mart_row_counts(spark, wh)) == counts
