"""Streaming jobs: a table delivered as several files, processed in two runs that share a
checkpoint, must give exactly the batch answer -- nothing lost, nothing counted twice."""

from __future__ import annotations

import os
import shutil

import duckdb
import pytest

from marquee.plans import ingest, sessions
from marquee.streaming import jobs
from tests.oracle import assert_same


def _split_table(src: str, dst: str, table: str, parts: int) -> list[str]:
    """The table in several files: ratings by user, so that every file spans all times and most
    rows are late; lines in their order."""
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{src}/{table}.parquet')").fetchone()[0]
    step = n // parts + 1
    files = []
    for i in range(parts):
        path = os.path.join(dst, f"{table}-{i}.parquet")
        part = f"WHERE user_id % {parts} = {i}" if table == "ratings" else f"LIMIT {step} OFFSET {i * step}"
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}/{table}.parquet') {part}) "
                    f"TO '{path}' (FORMAT PARQUET)")
        files.append(path)
    return files


CASES = {
    "stream_ingest_rating_lines": (jobs.run_stream_ingest_rating_lines, ingest.INGEST_RATING_LINES_SQL),
    "stream_hourly_rating_counts": (jobs.run_stream_hourly_rating_counts, jobs.STREAM_HOURLY_RATING_COUNTS_SQL),
    "stream_user_running_counts": (jobs.run_stream_user_running_counts, jobs.STREAM_USER_RUNNING_COUNTS_SQL),
    "stream_latest_rating_state": (jobs.run_stream_latest_rating_state, jobs.STREAM_LATEST_RATING_STATE_SQL),
    "stream_dedupe_ratings": (jobs.run_stream_dedupe_ratings, jobs.STREAM_DEDUPE_RATINGS_SQL),
    "stream_user_sessions": (jobs.run_stream_user_sessions, sessions.USER_RATING_SESSIONS_SQL),
    "stream_genre_daily_sliding": (jobs.run_stream_genre_daily_sliding, jobs.STREAM_GENRE_DAILY_SLIDING_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_restart_gives_the_batch_answer(spark, data_dir, scratch_dir, name):
    src = os.path.join(data_dir, "sf0.01")
    staging = os.path.join(scratch_dir, "staging")
    live = os.path.join(scratch_dir, "live")
    os.makedirs(staging)
    os.makedirs(live)
    table = "landing_lines" if name == "stream_ingest_rating_lines" else "ratings"
    files = _split_table(src, staging, table, 3)
    shutil.copy(os.path.join(src, "movie_genres.parquet"), live)
    run, sql = CASES[name]
    work = os.path.join(scratch_dir, "work")
    shutil.copy(files[0], live)
    shutil.copy(files[1], live)
    run(spark, live, workdir=work)
    shutil.copy(files[2], live)
    result = run(spark, live, workdir=work)
    con_dir = os.path.join(scratch_dir, "oracle")
    os.makedirs(con_dir)
    duckdb.connect().execute(
        f"COPY (SELECT * FROM read_parquet('{staging}/{table}-*.parquet')) TO '{con_dir}/{table}.parquet' "
        "(FORMAT PARQUET)")
    shutil.copy(os.path.join(src, "movie_genres.parquet"), con_dir)
    assert_same(result, sql, con_dir)


def test_stream_reads_a_table_stored_as_a_folder(spark, data_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "live", "ratings.parquet")
    os.makedirs(folder)
    _split_table(os.path.join(data_dir, "sf0.001"), folder, "ratings", 3)
    result = jobs.run_stream_dedupe_ratings(spark, os.path.dirname(folder))
    rows = spark.read.parquet(folder).where("rated_at IS NOT NULL").distinct()
    assert result.count() == rows.count() > 0 and result.exceptAll(rows).isEmpty()


def test_latest_ratings_keep_no_streaming_state(spark, data_dir, scratch_dir):
    """What came before is not held in memory or written again with each batch."""
    assert jobs.run_stream_latest_rating_state(spark, f"{data_dir}/sf0.001", scratch_dir).count() > 0
    assert os.path.isdir(f"{scratch_dir}/checkpoint/commits") and not os.path.exists(f"{scratch_dir}/checkpoint/state")
