"""The CSV results log and its upkeep: round trip, ranking, dedupe, compaction, merge."""

from __future__ import annotations

import os

from playtally.operators import log_upkeep
from playtally.plans import log_jobs
from playtally.sources import versioned

COUNTS = "window_start string, window_end string, genre string, count long"
LOG = "batch_id long, window_start string, window_end string, genre string, count long"
W = ("2025-09-07 21:00:00", "2025-09-07 21:01:00")


def test_compaction_and_idempotent_merge(spark, scratch):
    log = spark.createDataFrame([(1, *W, "pop", 2), (2, *W, "pop", 1), (2, *W, None, 1), (3, *W, "x", None)], LOG)
    table = f"{scratch}/compacted"
    first = {tuple(r) for r in log_jobs.compact_log(spark, log, table).collect()}
    assert first == {(*W, "pop", 3), (*W, None, 1)}
    new = spark.createDataFrame([(*W, "pop", 5), (*W, "", 2), ("2025-09-07 21:05:00", "2025-09-07 21:06:00", "jazz", 1)], COUNTS)
    merged = {(r.window_start, r.genre): r["count"] for r in log_jobs.merge_into_compacted(spark, table, new, "batch-a").collect()}
    assert merged == {(W[0], "pop"): 8, (W[0], None): 3, ("2025-09-07 21:05:00", "jazz"): 1}
    version = versioned.current_version(spark, table)
    again = {(r.window_start, r.genre): r["count"] for r in log_jobs.merge_into_compacted(spark, table, new, "batch-a").collect()}
    assert again == merged and versioned.current_version(spark, table) == version


def test_uncommitted_version_is_not_read(spark, scratch):
    table = f"{scratch}/t"
    versioned.commit(spark, table, spark.createDataFrame([(1,)], "a int"), set())
    spark.createDataFrame([(2,)], "a int").write.parquet(f"{table}/v000002/data")
    assert [r.a for r in versioned.read_current(spark, table).collect()] == [1]


def test_retried_batches_are_found(spark):
    log = spark.createDataFrame([(1, *W, "pop", 2), (1, *W, "pop", 2), (2, *W, "pop", 2), (3, *W, None, None), (3, *W, None, None)], LOG)
    assert sorted(r.batch_id for r in log_upkeep.retried_batches(log).collect()) == [1, 3]
    assert log_upkeep.without_retries(log).count() == 2


def test_first_merge_creates_the_compacted_table(spark, scratch):
    new = spark.createDataFrame([(*W, "pop", 5), (*W, "", 2)], COUNTS)
    merged = {(r.window_start, r.genre): r["count"] for r in log_jobs.merge_into_compacted(spark, f"{scratch}/t", new, "a").collect()}
    assert merged == {(W[0], "pop"): 5, (W[0], None): 2}
