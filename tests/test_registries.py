"""Merging day rows into a stored registry against a plain merge of the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from questline.operators.dedupe import first_per_key
from questline.operators.registry import LOADED_DAY
from questline.operators.upsert import read_table
from questline.plans import registries
from questline.session import new_run_path


@pytest.mark.parametrize("registry", ["app", "web"])
def test_stored_registry_and_log_match_a_plain_merge(spark, data_root, registry):
    touches = registries.daily_touches(spark, f"{data_root}/odd")[registry]
    # a few long "days" keep the test short
    days = touches.withColumn(LOADED_DAY, F.trunc(LOADED_DAY, "month") + F.floor(F.dayofmonth(LOADED_DAY) / 11).cast("int"))
    rows = first_per_key(days, ["game_code", "user_id", LOADED_DAY], [F.xxhash64(*touches.columns)]).checkpoint()
    stored, log = {}, set()
    for r in sorted(rows.collect(), key=lambda r: r.loaded_day):
        player = (r.game_code, r.user_id)
        before = stored.get(player)
        if before is None or (before.media_source == "unknown" and r.media_source != "unknown"):
            stored[player] = r
            if before is not None:
                log.add((*player, before.loaded_day, r.loaded_day, before.campaign, r.media_source, r.campaign))
    root = new_run_path(spark, "registry-test")
    registries.merge_days(spark, rows, root)
    assert sorted(map(repr, read_table(spark, f"{root}/registry", rows.schema).collect())) == sorted(map(repr, stored.values()))
    found = read_table(spark, f"{root}/upgrades")
    found = set() if found is None else {tuple(r) for r in found.select(*registries.UPGRADE_COLUMNS).collect()}
    assert found == log
