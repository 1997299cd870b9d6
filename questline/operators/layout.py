"""Row placement before a partitioned write.

Without it, every task writes a file into every output folder it has rows
for, which explodes into many tiny files. The REBALANCE hint shuffles rows by
the output partition columns and lets adaptive execution coalesce small
output partitions and split a skewed one (one busy game-day) across several
tasks and files, so folders get few, reasonably sized files at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *partition_by) if partition_by else df
