"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.session import work_dir

# Largest side, in rows, that the helpers broadcast after counting it.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it proves to have at most ``max_rows`` rows; otherwise leave
    it to a shuffle join.

    Meant for derived tables whose size the schema does not bound. The table is written to
    shared storage first and counted there, so it is computed once whatever its size.
    """
    spark = df.sparkSession
    path = work_dir(spark, "join-side")
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    return F.broadcast(stored) if stored.count() <= max_rows else stored
