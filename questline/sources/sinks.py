"""Warehouse tables: append or overwrite a frame, and derive a table definition.

Tables are Parquet folders, which keep column names, order and types exactly.
``write_jdbc`` writes the same frame to a JDBC warehouse instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questline.operators.layout import rebalanced
from questline.operators.upsert import read_table


def write_table(df: DataFrame, table: str, mode: str = "append", partition_by: Sequence[str] = ()) -> None:
    """Append rows or overwrite the table; the table is created if absent."""
    if mode not in ("append", "overwrite"):
        raise ValueError(mode)
    writer = rebalanced(df, partition_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    create_table_options: str | None = None,
) -> None:
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def _is_timestamp(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.TimestampType, T.TimestampNTZType))


def storage_types(df: DataFrame) -> list[tuple[str, str]]:
    """(column, storage type) in column order.

    A timestamp column whose non-NULL values are all exactly midnight is stored
    as a date; one aggregation over the frame decides every such column.
    """
    timestamps = [f.name for f in df.schema.fields if _is_timestamp(f.dataType)]
    midnight = {}
    if timestamps:
        checks = [
            F.bool_and(F.col(c) == F.date_trunc("day", F.col(c)).cast(df.schema[c].dataType)).alias(c)
            for c in timestamps
        ]
        row = df.agg(*checks).first()
        midnight = {c: bool(row[c]) if row[c] is not None else False for c in timestamps}
    return [
        (f.name, "date" if midnight.get(f.name) else f.dataType.simpleString()) for f in df.schema.fields
    ]


def table_definition(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per (frame, column): position, name, storage type, and whether it is the key (first column)."""
    rows = []
    for name, df in frames.items():
        for position, (column, storage) in enumerate(storage_types(df), start=1):
            rows.append((name, position, column, storage, position == 1))
    return spark.createDataFrame(rows, "frame string, position int, column_name string, storage_type string, is_key boolean")


def create_table_from_frame(spark: SparkSession, df: DataFrame, table: str) -> bool:
    """Create an empty table with the derived storage types unless it exists.

    Returns True when the table was created, False when it was kept as it is.
    """
    if read_table(spark, table) is not None:
        return False
    fields = []
    for (column, storage), field in zip(storage_types(df), df.schema.fields):
        data_type = T.DateType() if storage == "date" and _is_timestamp(field.dataType) else field.dataType
        fields.append(T.StructField(column, data_type, True))
    spark.createDataFrame([], T.StructType(fields)).write.mode("errorifexists").parquet(table)
    return True
