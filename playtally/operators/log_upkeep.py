"""Upkeep of the results log: compaction, removal of retried writes, merging new counts.

The log holds additive partial counts, so a window and genre may have many rows. Rows
with a NULL count are stray header lines and never count. A retried batch write leaves
rows equal in every column, including ``batch_id``; counting such a row once undoes the
retry, while rows that differ in any column (even only in count) are distinct partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.schema import COUNTS_COLUMNS

LOG_COLUMNS = ("batch_id", *COUNTS_COLUMNS)
KEY_COLUMNS = ("window_start", "window_end", "genre")


def counted_rows(log: DataFrame) -> DataFrame:
    """Log rows that carry a count."""
    return log.where(F.col("count").isNotNull())


def without_retries(log: DataFrame) -> DataFrame:
    """One row per distinct counted log row (all five columns)."""
    return counted_rows(log.select(*LOG_COLUMNS)).distinct()


def retried_batches(log: DataFrame, key: str = "batch_id") -> DataFrame:
    """``key`` (``batch_id``, or the folder of a batch) wherever a row was written more than once."""
    columns = dict.fromkeys([key, *LOG_COLUMNS])
    return log.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key).distinct()


def compact(log: DataFrame) -> DataFrame:
    """One row per window and genre with the sum of its counted partial rows."""
    return (
        counted_rows(log)
        .groupBy(*KEY_COLUMNS)
        .agg(F.sum("count").cast("bigint").alias("count"))
        .select(*COUNTS_COLUMNS)
    )


def empty_genre_as_null(counts: DataFrame) -> DataFrame:
    """The empty genre becomes NULL, as it does after a CSV round trip."""
    return counts.withColumn("genre", F.when(F.col("genre") != "", F.col("genre")))
