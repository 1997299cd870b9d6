"""Sessions and credited payments on hand-worked rows. All players and payments are made up for the test."""

from __future__ import annotations

import datetime as dt

from questline.plans import activity

START = dt.datetime(2024, 3, 30, 23, 45)


def _at(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_sessions_end_after_more_than_thirty_minutes(spark):
    schema = "game_code string, user_id string, time timestamp_ntz, mark_1 long, mark_2 long"
    app = [(0, 1), (0, 1), (0, 2), (30, 3), (60.02, 4), (61, 5), (500, 6)]
    feed = [(59, 1), (95, 2), (500, 6)]
    frames = [spark.createDataFrame([("g", "p", _at(m), mark, mark) for m, mark in rows], schema) for rows in (app, feed)]
    other = spark.createDataFrame([("h", "p", _at(10), 1, 1)], schema)
    found = activity.play_sessions([frames[0], other], [frames[1]]).collect()
    assert sorted(map(tuple, found)) == [
        ("g", "p", _at(0), _at(61), 5, 1),
        ("g", "p", _at(95), _at(95), 0, 1),
        ("g", "p", _at(500), _at(500), 1, 1),
        ("h", "p", _at(10), _at(10), 1, 0),
    ]


def test_rows_that_differ_only_in_where_a_null_stands_are_different(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    assert rows.select(*activity._row_marks(rows)).distinct().count() == 2


def test_payments_go_to_the_latest_return_of_the_last_thirty_days(spark):
    hour = 60
    returns = [("p", 0, "b", "x"), ("p", 0, "a", "z"), ("p", 0, "a", "y"), ("p", 10 * hour, "", None), ("q", 0, "idle", "nan")]
    returns = spark.createDataFrame(
        [("g", user, _at(m), source, campaign) for user, m, source, campaign in returns],
        "game_code string, user_id string, time timestamp_ntz, media_source string, campaign string",
    )
    payments = [("p", -1, 1), ("p", 0, 2), ("p", 9 * hour, 4), ("p", 10 * hour, 8), ("p", 730 * hour, 16), ("p", 730 * hour + 1, 32), ("r", 5, 64)]
    payments = spark.createDataFrame(
        [("g", user, _at(m), revenue) for user, m, revenue in payments], "game_code string, user_id string, time timestamp_ntz, revenue long"
    )
    found = activity.retargeting_revenue(returns, payments).collect()
    assert sorted(map(tuple, found)) == [
        ("g", "a", "y", 1, 1, 2, 6),
        ("g", "a", "z", 1, 0, 0, 0),
        ("g", "b", "x", 1, 0, 0, 0),
        ("g", "idle", "unknown", 1, 0, 0, 0),
        ("g", "unknown", "unknown", 1, 1, 2, 24),
    ]
