"""Jobs over the results log of partial counts (``count_log`` or a CSV log folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators import log_upkeep
from playtally.operators.totals import genre_totals, rank_genres, top_genres
from playtally.operators.window_counts import window_genre_counts, with_event_time
from playtally.schema import COUNTS_COLUMNS
from playtally.session import pin_utc, work_dir
from playtally.sources import results_log, tables, versioned

_PLAYS_THROUGH = "plays through "


def genre_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total plays per genre: the log's partial counts summed."""
    return genre_totals(tables.count_log(spark, tables_dir))


def genre_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every genre of the log, ranked by total plays."""
    return rank_genres(genre_totals(tables.count_log(spark, tables_dir)))


def top_genres_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` best-ranked genres of the log (20 by default, what the ranking shows)."""
    return top_genres(genre_totals(tables.count_log(spark, tables_dir)), k)


def analyze_results_log(spark: SparkSession, log_dir: str, k: int = 20, show: bool = True) -> DataFrame:
    """Read a CSV results log with its header, rank genres by total plays, print the
    first ``k`` untruncated and return them."""
    ranking = top_genres(genre_totals(results_log.read_log(spark, log_dir)), k)
    if show:
        results_log.show_ranking(ranking, k)
    return ranking


def genre_totals_without_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked totals per genre, counting each retried batch write once."""
    return rank_genres(genre_totals(log_upkeep.without_retries(tables.count_log(spark, tables_dir))))


def dedupe_log_in_place(spark: SparkSession, log_dir: str) -> DataFrame:
    """Remove the rows that retried writes repeated from a log of many small batches.

    Only the folders that hold an affected batch are rewritten; their distinct rows are
    checkpointed first, so the rewrite does not read what it replaces. Returns the distinct
    counted rows of the whole log afterwards.
    """
    log = results_log.read_batches(spark, log_dir)
    affected = log_upkeep.retried_batches(log, "batches")
    fixed = log.join(affected, "batches", "left_semi").select(*log_upkeep.LOG_COLUMNS).distinct().checkpoint(eager=True)
    if not fixed.isEmpty():
        results_log.write_log(fixed, log_dir, replace=True)
    return log_upkeep.without_retries(results_log.read_batches(spark, log_dir))


def read_compacted(spark: SparkSession, compacted_dir: str) -> DataFrame:
    """The compacted table: one row per window and genre."""
    return versioned.read_current(spark, compacted_dir).select(*COUNTS_COLUMNS)


def _commit_sum(spark: SparkSession, compacted_dir: str, parts: DataFrame, applied: set[str]) -> DataFrame:
    """Store the sum of ``parts``; ``merged`` is the share of each count that came from merges."""
    total = parts.groupBy(*log_upkeep.KEY_COLUMNS).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("count", "merged")])
    versioned.commit(spark, compacted_dir, total, applied)
    return read_compacted(spark, compacted_dir)


def compact_log(spark: SparkSession, log: DataFrame, compacted_dir: str) -> DataFrame:
    """Write the log's merged totals as a new version of ``compacted_dir``; the old
    version stays current until the new one is complete. Counts merged into the old version
    are not in the log, so they are carried over. Returns the new table."""
    parts = log_upkeep.compact(log).withColumn("merged", F.lit(0))
    if versioned.current_version(spark, compacted_dir) is not None:
        old = versioned.read_current(spark, compacted_dir).where("merged > 0")
        parts = parts.unionByName(old.withColumn("count", F.col("merged")))
    return _commit_sum(spark, compacted_dir, parts, versioned.applied_ids(spark, compacted_dir))


def merge_into_compacted(spark: SparkSession, compacted_dir: str, new_counts: DataFrame, merge_id: str) -> DataFrame:
    """Add ``new_counts`` to the compacted table keyed by window and genre.

    ``merge_id`` names the new input; merging an id that the table already holds leaves it
    unchanged, so a rerun is harmless. The first merge creates the table.
    """
    applied = versioned.applied_ids(spark, compacted_dir)
    if merge_id in applied:
        return read_compacted(spark, compacted_dir)
    parts = log_upkeep.empty_genre_as_null(new_counts).select(*COUNTS_COLUMNS).withColumn("merged", F.col("count"))
    if versioned.current_version(spark, compacted_dir) is not None:
        parts = parts.unionByName(versioned.read_current(spark, compacted_dir))
    return _commit_sum(spark, compacted_dir, parts, applied | {merge_id})


def merge_new_plays(spark: SparkSession, plays: DataFrame, compacted_dir: str) -> DataFrame:
    """Merge the window counts of the plays that arrived after the last merge.

    Plays are numbered by arrival, and each merge is named by the last number it took, so a
    rerun without new plays changes nothing and new ones are added once.
    """
    marks = [int(i.removeprefix(_PLAYS_THROUGH)) for i in versioned.applied_ids(spark, compacted_dir) if i.startswith(_PLAYS_THROUGH)]
    if marks:
        plays = plays.where(F.col("seq") > max(marks))
    last = plays.agg(F.max("seq")).first()[0]
    if last is None and marks:
        return read_compacted(spark, compacted_dir)
    plays = plays.where(F.col("seq") <= last) if last is not None else plays
    return merge_into_compacted(spark, compacted_dir, window_genre_counts(with_event_time(plays)), f"{_PLAYS_THROUGH}{last or 0}")


def compact_results_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the log's partial rows into one row per window and genre, as a new table."""
    return compact_log(spark, tables.count_log(spark, tables_dir), work_dir(spark, "compacted"))


def merge_counts_into_compacted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the log (each retried write once, empty genre as NULL), then merge the
    plays' window counts into it; late plays add to old windows."""
    pin_utc(spark)
    compacted_dir = work_dir(spark, "compacted")
    old = log_upkeep.empty_genre_as_null(log_upkeep.without_retries(tables.count_log(spark, tables_dir)))
    compact_log(spark, old, compacted_dir)
    return merge_new_plays(spark, tables.plays(spark, tables_dir), compacted_dir)
