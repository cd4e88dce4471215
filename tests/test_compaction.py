"""Merging the files of arriving ratings: no row changes, whenever the job stops or a reader looks."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from marquee.sources.tables import catalog
from marquee.streaming import compaction
from tests.oracle import duck_rows, spark_rows


def _rows(df):
    return Counter(spark_rows(df))


def test_small_files_are_merged_without_loss(spark, data_dir, scratch_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    arrivals = catalog(spark, folder).rating_arrivals
    want = _rows(arrivals)
    store = f"{scratch_dir}/store"
    # The first batches arrive; a merge is stopped after its files are written.
    compaction.store_batches(arrivals.where("batch_no < 12"), store)
    publish = compaction._publish

    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(compaction, "_publish", stop)
    with pytest.raises(RuntimeError):
        compaction.merge_small_files(spark, store)
    monkeypatch.setattr(compaction, "_publish", publish)
    early = compaction.read_arrivals(spark, store)
    some = _rows(arrivals.where("batch_no < 12"))
    assert _rows(early) == some
    assert compaction.merge_small_files(spark, store)
    assert _rows(early) == some  # a reader that began before the merge
    assert _rows(compaction.read_arrivals(spark, store)) == some
    # The others arrive.
    report = spark_rows(compaction.compact_arrival_files(arrivals, store))
    days = dict(duck_rows("SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE), count(*) FROM rating_arrivals GROUP BY 1", folder))
    assert {r[0]: r[3] for r in report} == days and all(r[2] == 1 for r in report)
    assert _rows(compaction.read_arrivals(spark, store)) == want
    assert not compaction.merge_small_files(spark, store)


def test_large_days_keep_several_files(spark, data_dir, scratch_dir):
    folder, target = os.path.join(data_dir, "sf0.01"), 15_000
    arrivals = catalog(spark, folder).rating_arrivals
    batches = dict(duck_rows("SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE), count(DISTINCT batch_no) "
                             "FROM rating_arrivals GROUP BY 1", folder))
    report = spark_rows(compaction.compact_arrival_files(arrivals, f"{scratch_dir}/store", target))
    sizes = {str(r["day"]): -(-r["bytes"] // target) for r in compaction._files_per_day(spark, f"{scratch_dir}/store").collect()}
    assert all(before >= batches[day] and after <= (1 if sizes[day] == 1 else 2 * sizes[day]) for day, before, after, _ in report)
    assert max(r[2] for r in report) > 1
    assert not compaction.merge_small_files(spark, f"{scratch_dir}/store", target)
    assert compaction.compact_arrival_files(arrivals.limit(0), f"{scratch_dir}/empty").count() == 0
