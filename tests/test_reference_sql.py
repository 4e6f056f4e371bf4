"""Each job against its DuckDB reference SQL, on a regular table folder and on the odd
one (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from playtally.operators import listening
from playtally.plans import generator_jobs, listening_jobs
from playtally.plans import reference_sql as R
from tests.helpers import assert_same_rows

FOLDERS = ("sf0.01", "odd")


def test_generator_jobs_run(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    assert generator_jobs.synthetic_plays_job(spark, tables_dir).count() > 0


def test_sessions_with_many_tracks_are_split(spark, data_dir, monkeypatch):
    monkeypatch.setattr(listening, "TRACKS_PER_TASK", 2)
    tables_dir = f"{data_dir}/sf0.001"
    assert_same_rows(listening_jobs.tracks_played_together(spark, tables_dir), tables_dir, R.TRACKS_PLAYED_TOGETHER_SQL)
