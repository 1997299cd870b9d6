"""First-row selection and distinct counting that stay safe under skew.

* ``first_per_key`` keeps one row per key with ``row_number() == 1``. Spark
  plans this as a window group limit that also runs *before* the shuffle, so a
  hot key (a QA device, a load-test account) reaches the exchange as one row
  per input partition instead of all of its rows.
* ``distinct_count`` counts distinct values per group by first shuffling on
  (group, value) and then counting with map-side partial aggregation, so no
  single task receives every distinct value of a huge group.
* ``drop_copies`` removes repeated copies of a row. Operational logs promise
  that rows sharing a log or transaction id are exact copies, so a hash
  distinct over the projected columns (hash aggregation, no sort) leaves one
  row per id; the shuffle is on the whole row, which spreads evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_rank"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order`` (ascending columns sort NULLs first)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)


def ascending(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def distinct_count(
    df: DataFrame, keys: Sequence[str], value: str | Column, name: str
) -> DataFrame:
    """Number of distinct non-NULL ``value`` per ``keys`` group."""
    value_col = F.col(value) if isinstance(value, str) else value
    pairs = df.select(*keys, value_col.alias("_value")).filter(F.col("_value").isNotNull()).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep one of each set of identical rows (project the needed columns first)."""
    return df.distinct()
