"""Readers of the service's Parquet tables, one file or folder per table in a tables folder.

* ``play_messages`` - the topic dump: partition, offset, broker time, key and raw value.
* ``plays`` - events read from dropped files, with arrival ``seq`` and the file's name and time.
* ``count_log`` - the results log of partial counts, with the batch that wrote each row.
* ``committed_offsets`` - the consumer's commit history per topic partition.
* ``gen_requests`` - synthetic-traffic requests (rate, total or duration, start, seed).

Only the columns a job selects are read: Spark prunes the Parquet scan and pushes filters
into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# A scan is spread when it has at most one split for this many cores.
SPREAD_BELOW_SHARE = 4


def spread_scan(scan: DataFrame) -> DataFrame:
    """Deal the rows of a bare scan over all cores when it has far fewer splits than these (a
    table of one file and one row group, or a small micro-batch), so CPU-heavy decoding is not
    left to a few tasks. Counting the splits of a scan starts no job."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan if scan.rdd.getNumPartitions() * SPREAD_BELOW_SHARE > cores else scan.repartition(cores)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the tables folder (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def play_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_messages")


def payload_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``play_messages`` for jobs that decode payloads: a scan of few splits is spread."""
    return spread_scan(play_messages(spark, tables_dir))


def plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plays")


def count_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_log")


def committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "committed_offsets")


def gen_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gen_requests")
