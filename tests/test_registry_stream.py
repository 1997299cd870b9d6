"""The registry from arriving batches against a plain merge of the same rows. All players are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from questline.operators.dedupe import ascending, first_per_key
from questline.plans import mobile
from questline.sources.tables import Tables
from questline.session import new_run_path
from questline.streaming import registry_stream

SCHEMA = "game_code string, user_id string, media_source string, campaign string, loaded_day date"


def _order(columns):
    return ascending(["campaign", "media_source"])


def _day_rows(rows):
    return first_per_key(rows, ["game_code", "user_id", "loaded_day"], _order(rows.columns))


def _stored(spark, root):
    return sorted(map(tuple, registry_stream.read_registry(spark, root).collect()))


def test_any_order_of_arrival_gives_the_same_registry(spark):
    rng = random.Random(11)
    rows = [
        (rng.choice("gh"), f"p{rng.randint(0, 25)}", rng.choice(["unknown", "unknown", "x", "y"]), f"c{rng.randint(0, 9)}", dt.date(2024, 1, rng.randint(1, 6)))
        for _ in range(300)
    ] + [("g", "undated", "x", "c1", None)]
    best, expected = {}, []
    for game, user, source, campaign, day in rows[:-1]:
        key = (game, user, day)
        best[key] = min(best.get(key, (campaign, source)), (campaign, source))
    for game, user in sorted({k[:2] for k in best}):
        days = sorted((k[2], v[1], v[0]) for k, v in best.items() if k[:2] == (game, user))
        day, source, campaign = next((d for d in days if d[1] != "unknown"), days[0])
        expected.append((game, user, day, day != days[0][0], source, campaign))
    root = new_run_path(spark, "stream-registry")
    rng.shuffle(rows)
    batches = [spark.createDataFrame(rows[i::3], SCHEMA) for i in range(3)]
    for batch in [*batches, batches[0]]:  # the first one comes twice
        registry_stream.merge_touches(spark, root, _day_rows(batch), _order)
    assert _stored(spark, root) == sorted(expected)


def test_stream_of_event_files_matches_all_history(spark, data_root):
    tables = f"{data_root}/odd"
    t = Tables(spark, tables)
    root, inbox = new_run_path(spark, "stream-registry"), new_run_path(spark, "stream-inbox")
    events, places = t.inapp_events, t.places

    def arrive(part):
        events.filter(F.pmod(F.xxhash64("event_time"), F.lit(2)) == part).write.parquet(f"{inbox}/{part}")
        registry_stream.player_registry_stream(
            spark, {f"{inbox}/*": events.schema}, lambda rows: mobile.daily_touches(rows, places), lambda _: mobile.touch_order(), root
        ).awaitTermination()

    arrive(1)
    arrive(0)
    expected = registry_stream.registry_rows(mobile.daily_touches(events, places)).select(*registry_stream.REGISTRY_COLUMNS)
    assert _stored(spark, root) == sorted(map(tuple, expected.collect()))
    sources = mobile.mobile_registrations(events, places).select("game_code", "user_id", "media_source", "campaign")
    assert {(g, u, m, c) for g, u, _, _, m, c in _stored(spark, root)} == {tuple(r) for r in sources.collect()}
