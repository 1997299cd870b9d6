"""CSV report files: header CSV with doubled-quote escaping and multi-line cells.

Reports are read as text (no type inference, so ids keep leading zeros and
values are never re-typed) or bound to a declared schema by position, in which
case a cell that does not parse as its type becomes NULL and the row is kept.

A multi-line CSV file cannot be split, so each file is one task. Written reports
therefore hold a bounded number of rows a file, however large the input's partitions are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questline import config
from questline.operators.layout import rebalanced

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
}

# Rows of a written file at most: some 50 MB of event exports.
FILE_ROWS = 50_000

# A quoted empty cell ("") is read as this marker and turned back into '' below,
# so that it stays apart from an unquoted empty cell, which means NULL.
QUOTED_EMPTY = "\u0000"

PARTNER_REPORT_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in config.PARTNER_REPORT_CELLS]
)


def _restore_empty_text(df: DataFrame) -> DataFrame:
    return df.select(
        [
            F.when(F.col(f.name) == F.lit(QUOTED_EMPTY), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_report_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Every cell as text with the header names as written.

    An unquoted empty cell is NULL; a quoted empty cell is ''.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").option("emptyValue", QUOTED_EMPTY).csv(path)
    return _restore_empty_text(raw)


def read_typed_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Cells bound to ``schema`` by position; unparsable cells become NULL.

    Partition folders under ``path`` (``name=value``) are added as columns.
    """
    raw = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("enforceSchema", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("emptyValue", QUOTED_EMPTY)
        .csv(path)
    )
    return _restore_empty_text(raw)


def write_report_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite", file_rows: int = FILE_ROWS
) -> None:
    """Write header CSV that ``read_report_csv`` reads back cell for cell.

    Inner quotes are doubled, cells keep surrounding white space, NULL is an
    empty unquoted cell and '' an empty quoted one.
    """
    writer = (
        rebalanced(df, partition_by)
        .write.mode(mode)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", file_rows)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
