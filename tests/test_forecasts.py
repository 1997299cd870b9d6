"""Revenue forecasts: what counts as the outcome, what a prediction may know, and how good it is."""

from __future__ import annotations

import datetime as dt

from questline.plans import forecasts

DAY = dt.date(2024, 1, 1)


def _tables(spark, payments):
    """Made-up logins of 60 players on day 0, one on day 30 and one on day 31, and some payments."""
    logins = [(str(i), "g", 0) for i in range(60)] + [("0", "g", 30), ("late", "g", 1), ("late", "g", 30)]
    logins = spark.createDataFrame([(a, g, DAY + dt.timedelta(n)) for a, g, n in logins], "account_id string, game_code string, login_date date")
    rows = [(a, "g", DAY + dt.timedelta(n), r, 1) for a, n, r in payments]
    return logins, spark.createDataFrame(rows, "account_id string, game_code string, topup_date date, revenue long, transaction long")


def _found(rows):
    return {r.account_id: (r.actual_revenue, r.predicted_revenue) for r in rows.collect()}


def test_outcome_runs_from_day_8_to_day_30(spark):
    payments = [("1", 7, 100), ("1", 8, 10), ("1", 30, 5), ("1", 31, 1000), ("2", 0, -50), ("late", 3, 70)]
    found = _found(forecasts.revenue_forecast(*_tables(spark, payments)))
    assert len(found) == 61
    assert (found["1"][0], found["2"][0], found["3"][0], found["late"][0]) == (15, 0, 0, None)
    assert all(predicted >= 0 for _, predicted in found.values())


def test_no_player_sees_their_own_outcome(spark):
    first = [(str(i), i % 8, 100) for i in range(30)]
    before = _found(forecasts.revenue_forecast(*_tables(spark, [*first, ("5", 20, 300)])))
    after = _found(forecasts.revenue_forecast(*_tables(spark, [*first, ("5", 20, 9_999_999)])))
    assert before["5"][1] == after["5"][1]
    assert sum(before[a] != after[a] for a in before) > 10


def test_the_best_tenth_holds_at_least_half_of_the_revenue(spark, data_root):
    rows = forecasts.revenue_forecast_from_tables(spark, f"{data_root}/sf0.1").filter("actual_revenue is not null").collect()
    assert len(rows) >= 1000
    best = sorted(rows, key=lambda r: -r.predicted_revenue)[: len(rows) // 10]
    assert sum(r.actual_revenue for r in best) >= 0.5 * sum(r.actual_revenue for r in rows)
