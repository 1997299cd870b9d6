"""Sizes of written report files, and what a batch of streamed logins writes. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from questline.operators.upsert import read_table
from questline.session import new_run_path
from questline.sources.csv import read_report_csv, write_report_csv
from questline.streaming import feeds


def _files(spark, path):
    return {row[0] for row in read_table(spark, path).select("_metadata.file_path").distinct().collect()}


def test_one_large_partition_becomes_several_report_files(spark):
    rows = spark.range(0, 1000, 1, 1).select(F.concat(F.lit('line "one"\n'), F.col("id")).alias("cell"), F.lit(None).cast("string").alias("none"))
    path = new_run_path(spark, "report-files")
    write_report_csv(rows, path, file_rows=300)
    read = read_report_csv(spark, path)
    assert read.select(F.input_file_name()).distinct().count() == 4
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, rows.collect()))


def test_a_batch_of_logins_leaves_stored_ones_in_place(spark):
    schema = "LogID long, AccountID long, GameCode string, OSType int, LoginDate timestamp_ntz"
    logins = [(i, i % 3, "g", 1, dt.datetime(2024, 1, 1 + i % 2, 5)) for i in range(12)]
    table, fact = new_run_path(spark, "stream-logins"), new_run_path(spark, "stream-fact")
    feeds.upsert_login_batch(spark, spark.createDataFrame(logins[:8], schema), table, fact)
    before = _files(spark, table)
    for _ in range(2):  # the second batch comes twice, and repeats logins of the first
        feeds.upsert_login_batch(spark, spark.createDataFrame(logins[5:] + logins[5:7], schema), table, fact)
        assert before < _files(spark, table)
        assert sorted(r.LogID for r in read_table(spark, table).collect()) == list(range(12))
        counts = {(r.account_id, r.login_date.day): r.number_login for r in read_table(spark, fact).collect()}
        assert counts == {(str(a), d): 2 for a in range(3) for d in (1, 2)}
