"""Arriving ratings: the scores equal those over both tables at once, and no row is lost or
stored twice, wherever the stream is cut or stopped."""

from __future__ import annotations

import glob
import os

import pytest

from marquee.session import stored
from marquee.sources.tables import catalog
from marquee.streaming import arrivals as jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_scores_after_stops_anywhere(spark, data_dir, scratch_dir, monkeypatch, size):
    folder = os.path.join(data_dir, size)
    tables, files = catalog(spark, folder), os.path.join(scratch_dir, "arrivals")
    jobs.write_arrival_files(tables.rating_arrivals, files)
    write, stops = jobs._write_changes, iter([0, 1, 1, 3])
    stop_in = next(stops)

    def lost(changed, base, batch_id):
        write(changed, base, batch_id)
        if batch_id == stop_in:
            raise RuntimeError("the driver is lost")  # after writing, before the batch is recorded

    monkeypatch.setattr(jobs, "_write_changes", lost)
    for following in [*stops, None]:
        with pytest.raises(Exception, match="the driver is lost"):
            jobs.update_movie_scores(tables.ratings, jobs.arrival_stream(spark, files, 5), scratch_dir)
        stop_in = following
    result = jobs.update_movie_scores(tables.ratings, jobs.arrival_stream(spark, files, 3), scratch_dir)
    assert assert_same(result, jobs.STREAM_MOVIE_SCORES_SQL, folder) > 0


@pytest.mark.parametrize("stop_in", [0, 2, 5])
def test_sink_holds_every_row_once(spark, data_dir, scratch_dir, stop_in):
    arrivals = catalog(spark, os.path.join(data_dir, "sf0.001")).rating_arrivals
    files = os.path.join(scratch_dir, "arrivals")
    jobs.write_arrival_files(arrivals, files)
    jobs.store_arrivals(jobs.arrival_stream(spark, files), scratch_dir, stop_in)
    at_stop = stored(jobs.stored_arrivals(spark, scratch_dir), "at_stop")
    assert at_stop.select("batch_no").distinct().count() == 4 * (stop_in + 1)  # in order, four files each
    jobs.store_arrivals(jobs.arrival_stream(spark, files), scratch_dir)
    sink = jobs.stored_arrivals(spark, scratch_dir)
    assert sink.exceptAll(arrivals).isEmpty() and arrivals.exceptAll(sink).isEmpty()
    for row in jobs.audit_arrivals(arrivals, at_stop, sink).collect():
        assert row.n_arrived == row.n_stored and (row.n_missing, row.n_repeated) == (0, 0)


def test_audit_finds_missing_and_repeated_rows(spark, data_dir):
    arrivals = catalog(spark, os.path.join(data_dir, "sf0.001")).rating_arrivals
    first = arrivals.orderBy("arrival_id").limit(5)
    sink = arrivals.join(first.limit(2), "arrival_id", "left_anti").unionByName(
        first.orderBy("arrival_id", ascending=False).limit(1))
    row = jobs.audit_arrivals(arrivals, first, sink).orderBy("batch_no").first()
    assert (row.n_at_stop, row.n_missing, row.n_repeated) == (5, 2, 1) and row.n_stored == row.n_arrived - 1


def test_batches_are_written_together_and_read_in_order(spark, scratch_dir):
    """The jobs that store arrivals do not grow with the batches, whose files are aged by their number."""
    rows = spark.range(400).selectExpr(
        "id AS arrival_id", "(id * 7) % 40 AS batch_no", "timestamp'2026-12-01' AS arrived_at", "id AS user_id",
        "id AS movie_id", "3.0D AS rating", "timestamp'2026-12-01' AS rated_at")
    spark.sparkContext.setJobGroup("arrivals", "arrivals")
    jobs.write_arrival_files(rows, f"{scratch_dir}/arrivals")
    ran = spark.sparkContext.statusTracker().getJobIdsForGroup("arrivals")
    spark.sparkContext.setJobGroup("others", "others")
    assert len(ran) < 10
    files = glob.glob(f"{scratch_dir}/arrivals/*/*.parquet")
    assert len(files) == 40 and sorted(files) == sorted(files, key=os.path.getmtime)
