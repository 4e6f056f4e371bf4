"""A table kept as numbered versions, so a rewrite replaces it only when complete.

Layout: ``<table>/v000001/data/`` (Parquet), ``<table>/v000001/_APPLIED`` (ids of the
inputs merged so far, one per line) and ``<table>/v000001/_COMMITTED``, written last.
Readers take the highest committed version; a writer that dies mid-way leaves an
uncommitted folder that no reader sees. One writer at a time is assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from playtally import fs

_VERSION = re.compile(r"^v(\d{6})$")


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    found = []
    for name in fs.list_names(spark, table_dir):
        m = _VERSION.match(name)
        if m:
            found.append(int(m.group(1)))
    return sorted(found)


def _path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v{version:06d}"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest committed version, or None for a new table."""
    for version in reversed(_versions(spark, table_dir)):
        path = _path(table_dir, version)
        if fs.exists(spark, f"{path}/_COMMITTED"):
            return path
    return None


def applied_ids(spark: SparkSession, table_dir: str) -> set[str]:
    """Ids of the inputs merged into the current version."""
    path = current_version(spark, table_dir)
    if path is None:
        return set()
    text = fs.read_text(spark, f"{path}/_APPLIED") or ""
    return {line for line in text.split("\n") if line}


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of the current version; fails when no version is committed yet."""
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version in {table_dir}")
    return spark.read.parquet(f"{path}/data")


def commit(spark: SparkSession, table_dir: str, rows: DataFrame, applied: set[str]) -> str:
    """Write ``rows`` as the next version and make it current once it is complete."""
    versions = _versions(spark, table_dir)
    path = _path(table_dir, (versions[-1] + 1) if versions else 1)
    rows.write.mode("errorifexists").parquet(f"{path}/data")
    fs.write_text(spark, f"{path}/_APPLIED", "\n".join(sorted(applied)) + "\n")
    fs.write_text(spark, f"{path}/_COMMITTED", "")
    return path
