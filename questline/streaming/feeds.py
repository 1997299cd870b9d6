"""Structured Streaming versions of the feed, purchase and login jobs.

Arriving files are read with a file source and processed exactly once:

* ``web_login_stream`` and ``mobile_purchase_stream`` apply the batch staging
  functions to each micro-batch and append to a Parquet file sink. The sink's
  commit log and the checkpoint make every input row land once, across
  restarts, in any order of arrival (late days included). Readers of the
  output folder see only committed files.
* ``fact_login_stream`` appends the logins of each micro-batch whose LogID is new
  to a login copy, then recounts and upserts only the (account, game, OS, day)
  rows the batch touched. A batch that comes again after a failure finds its
  logins stored and changes nothing, and a LogID that arrives twice counts once.

Every job runs with ``trigger(availableNow=True)`` by default: it processes
what has arrived and stops, which suits a scheduled run; pass a processing-time
trigger to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from questline import config
from questline.operators.layout import rebalanced
from questline.operators.upsert import in_partitions, keyed_upsert, read_table, same_values
from questline.plans import marts, mobile, web
from questline.session import checkpoint_root
from questline.sources.operational import INGEST_DAY


def _file_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _start(rows: DataFrame, output: str, checkpoint: str, partition_by: tuple[str, ...], trigger: dict | None) -> StreamingQuery:
    writer = (
        rows.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .partitionBy(*partition_by)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def web_login_stream(
    spark: SparkSession,
    feed_folder: str,
    feed_schema: T.StructType,
    games: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stage web logins from feed files as they arrive into the web login table."""
    feed = _file_stream(spark, feed_folder, feed_schema, max_files_per_trigger)
    return _start(web.web_logins(feed, games), output, checkpoint, ("game_code", "dt"), trigger)


def mobile_purchase_stream(
    spark: SparkSession,
    export_folder: str,
    export_schema: T.StructType,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stage mobile purchase events from in-app export files as they arrive."""
    exports = _file_stream(spark, export_folder, export_schema, max_files_per_trigger)
    return _start(mobile.mobile_purchases(exports, keep_export_date=True), output, checkpoint, ("game_code", "export_date"), trigger)


def read_stream_output(spark: SparkSession, output: str, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Committed rows of a streaming sink folder in the job's column order."""
    return spark.read.parquet(output).select(*columns)


FACT_LOGIN_SPEC = config.MARTS["fact_login"]


def upsert_login_batch(spark: SparkSession, batch: DataFrame, logins_table: str, fact_table: str) -> None:
    """Fold one batch of raw logins into the login copy and the daily login fact."""
    checkpoint_root(spark)
    logins = batch.select("LogID", "AccountID", "GameCode", "OSType", "LoginDate").withColumn(
        INGEST_DAY, F.to_date("LoginDate")
    )
    rows = logins.dropDuplicates(["LogID"]).checkpoint(eager=True)
    of_days = in_partitions(rows.select(INGEST_DAY).distinct().collect(), (INGEST_DAY,))
    new, stored = rows, read_table(spark, logins_table, rows.schema)
    if stored is not None:
        known = stored.filter(of_days).select("LogID")
        new = rows.join(known, same_values(rows, known, ["LogID"]), "left_anti")
    rebalanced(new, (INGEST_DAY,)).write.mode("append").partitionBy(INGEST_DAY).parquet(logins_table)
    touched = marts.unique_logins(rows).select(*FACT_LOGIN_SPEC.key).distinct()
    stored = read_table(spark, logins_table, rows.schema).filter(of_days)
    recount = marts.fact_login(stored).join(touched, list(FACT_LOGIN_SPEC.key), "left_semi")
    keyed_upsert(spark, fact_table, recount, FACT_LOGIN_SPEC.key, FACT_LOGIN_SPEC.partition_by)


def fact_login_stream(
    spark: SparkSession,
    login_folder: str,
    login_schema: T.StructType,
    logins_table: str,
    fact_table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``fact_login`` current as login files arrive."""
    logins = _file_stream(spark, login_folder, login_schema, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_login_batch(spark, batch, logins_table, fact_table)

    return (
        logins.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a stream and wait until it has processed everything available."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
