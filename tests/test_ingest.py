"""Delivery-line parsing checked against a plain-Python parser of the same rules,
plus the merges, duplicate-file detection, conversion, resumable load and export."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from marquee.plans import ingest
from marquee.sources.tables import catalog
from tests.oracle import assert_same, duck_rows, spark_rows

INT = re.compile(r"^[+-]?[0-9]+$")
NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _files(folder: str, feed: str) -> dict[str, list[tuple[int, str]]]:
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{folder}/landing_lines.parquet') "
        f"WHERE file_name LIKE 'incoming/{feed}/%' ORDER BY file_name, line_no").fetchall()
    out = defaultdict(list)
    for f, n, line in rows:
        if n == 1 and line.startswith("﻿"):
            line = line[1:]
        out[f].append((n, line))
    return out


def _as_int(s):
    return int(s) if INT.match(s) and -2**63 <= int(s) < 2**63 else None


def _as_num(s):
    if not NUM.match(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def python_movie_records(folder: str) -> list[tuple]:
    out = []
    for f, lines in _files(folder, "movies").items():
        texts = [t + "\n" for _, t in lines]
        reader = csv.reader(iter(texts), strict=True)
        consumed = 0
        while True:
            start = consumed
            try:
                fields = next(reader)
            except StopIteration:
                break
            except csv.Error:
                break
            consumed = reader.line_num
            if not fields:
                continue
            first_line = lines[start][0]
            if len(fields) != 8:
                continue
            mid, cost, rev, pop = _as_int(fields[0]), fields[5], fields[6], fields[7]
            if mid is None:
                continue
            d = fields[3]
            day = None
            if d:
                if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
                    continue
                try:
                    day = dt.date.fromisoformat(d[:10])
                except ValueError:
                    continue
            if (cost and _as_int(cost) is None) or (rev and _as_int(rev) is None) or \
                    (pop and _as_num(pop) is None):
                continue
            out.append((mid, fields[1] or None, fields[2] or None, day.isoformat() if day else None,
                        fields[4] or None, _as_int(cost) if cost else None, _as_int(rev) if rev else None,
                        round(_as_num(pop), 6) + 0.0 if pop else None, f, first_line))
    return out


def python_rating_records(folder: str) -> list[tuple]:
    out = []
    for f, lines in _files(folder, "ratings").items():
        for n, t in lines:
            if t == "":
                continue
            p = [x.strip(" ") for x in t.split(",")]
            if len(p) != 4:
                continue
            u, m, r, e = _as_int(p[0]), _as_int(p[1]), _as_num(p[2]), _as_int(p[3])
            if u is None or m is None or r is None or not (0.5 <= r <= 5.0) or e is None:
                continue
            out.append((u, m, round(r, 6) + 0.0, e * 1_000_000, f, n))
    return out


def python_genre_records(folder: str) -> list[tuple]:
    out = []
    for f, lines in _files(folder, "movie_genres").items():
        for n, t in lines:
            if t == "":
                continue
            p = t.split(",")
            if len(p) == 2 and _as_int(p[0]) is not None and p[1] != "":
                out.append((_as_int(p[0]), p[1], f, n))
    return out


def _folders(base):
    out = [os.path.join(base, "sf0.01")]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    for cand in (os.path.join(base, "odd"), odd):
        if os.path.isdir(cand):
            return out + [cand]
    return out


def test_movie_lines_match_python_csv(spark, data_dir):
    for folder in _folders(data_dir):
        got = Counter(spark_rows(ingest.run_ingest_movie_lines(spark, folder)))
        want = Counter(python_movie_records(folder))
        assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.mark.parametrize("chunk", [1, 2, 3, 7])
def test_movie_records_across_chunk_borders(spark, data_dir, chunk):
    from marquee.sources.delivery import movie_rows, split_rows
    for folder in _folders(data_dir):
        valid, _ = split_rows(movie_rows(catalog(spark, folder).landing_lines, chunk))
        got = Counter(spark_rows(valid.drop("delivery_date")))
        assert got == Counter(python_movie_records(folder))


def test_rating_lines_match_python(spark, data_dir):
    for folder in _folders(data_dir):
        got = Counter(spark_rows(ingest.run_ingest_rating_lines(spark, folder)))
        assert got == Counter(python_rating_records(folder))


def test_genre_lines_match_python(spark, data_dir):
    for folder in _folders(data_dir):
        got = Counter(spark_rows(ingest.run_ingest_genre_lines(spark, folder)))
        assert got == Counter(python_genre_records(folder))


def test_multiline_quoted_records(spark):
    # Made-up delivery lines for the test: quoted commas, doubled quotes, a
    # summary over three lines with an empty line inside, a BOM, blank lines
    # between records and one malformed record.
    rows = [
        ("incoming/movies/2026-11-02/batch-1.csv", 1, '﻿1,"Alpha, One","x ""y""",2003-05-17,94,10,20,1.5'),
        ("incoming/movies/2026-11-02/batch-1.csv", 2, ""),
        ("incoming/movies/2026-11-02/batch-1.csv", 3, '2,Beta,"first line'),
        ("incoming/movies/2026-11-02/batch-1.csv", 4, ""),
        ("incoming/movies/2026-11-02/batch-1.csv", 5, 'last line",2003-05-17T00:00:00.000+02:00,,,,'),
        ("incoming/movies/2026-11-02/batch-1.csv", 6, "3,Gamma,s,17/05/2003,94,1,2,3"),
        ("incoming/movies/2026-11-02/batch-1.csv", 7, "4,Delta,s,,94,n/a,2,3"),
        ("incoming/movies/2026-11-02/batch-1.csv", 8, '5,"Eps ""q"" ",,,,,,NaN'),
    ]
    lines = spark.createDataFrame([(i, f, n, t) for i, (f, n, t) in enumerate(rows)],
                                  "line_id bigint, file_name string, line_no int, line string")
    from marquee.sources.delivery import movie_rows, split_rows
    valid, rejected = split_rows(movie_rows(lines))
    got = {r["movie_id"]: r for r in valid.collect()}
    assert set(got) == {1, 2}
    assert got[1]["title"] == "Alpha, One" and got[1]["summary"] == 'x "y"' and got[1]["line_no"] == 1
    assert got[2]["summary"] == "first line\n\nlast line" and got[2]["line_no"] == 3
    assert str(got[2]["release_date"]) == "2003-05-17" and got[2]["cost"] is None
    reasons = {r["line_no"]: r["reason"] for r in rejected.collect()}
    assert reasons == {6: "bad_release_date", 7: "bad_cost", 8: "bad_popularity"}


@pytest.mark.parametrize("chunk", [1, 2, 4096])
def test_quotes_inside_unquoted_fields_match_python_csv(spark, chunk):
    # Made-up delivery lines: quotes in the middle of unquoted fields, text after a closing
    # quote, empty fields, and quoted fields that run over several lines.
    texts = ['1,A 5" disk,s,,,,,', '2,Plain,s,,,,,', '3,"Over', 'two ""lines"", ""', 'three" tail,s 3",,,,,',
             '4,"x"y"z",,,,,,', '', '5,"open', '"",still', '",end,,,,,', '6,a"b"c,"q,""r""",,,,,', ',"",,,,,,',
             '7,"",",",,,,,', '8,last "one,"never closed', '9,x,,,,,,']
    f = "incoming/movies/2026-11-02/batch-1.csv"
    lines = spark.createDataFrame([(i, f, i + 1, t) for i, t in enumerate(texts)],
                                  "line_id bigint, file_name string, line_no int, line string")
    from marquee.sources.delivery import movie_rows, split_rows
    valid, rejected = split_rows(movie_rows(lines, chunk))
    got = sorted((r["movie_id"], r["title"], r["summary"]) for r in valid.collect())
    want = sorted((int(r[0]), r[1] or None, r[2] or None)
                  for r in csv.reader(t + "\n" for t in texts) if len(r) == 8 and r[0])
    assert got == want and [r[0] for r in got] == [1, 2, 3, 4, 5, 6, 7]
    assert {r["line_no"]: r["reason"] for r in rejected.collect()} == {12: "bad_movie_id", 14: "bad_quoting"}


def test_incremental_ingest_of_no_lines(spark, scratch_dir):
    none = spark.createDataFrame([], "line_id bigint, file_name string, line_no int, line string")
    assert ingest.incremental_delivery_ingest(none, os.path.join(scratch_dir, "none")).collect() == []


def test_csv_entry_points_match_parquet_logic(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = spark_rows(ingest.run_top_profit_by_year_csv(spark, folder))
    assert got, "the delivered movies have qualifying rows"
    with pytest.raises(ValueError):
        ingest.run_top_profit_by_year_csv(spark, folder, fmt="json")
    with pytest.raises(ValueError):
        ingest.run_high_rater_share_csv(spark, folder, fmt="orc")
    recs = python_rating_records(folder)
    per_user = defaultdict(list)
    for u, _m, r, *_ in recs:
        per_user[u].append(r)
    want = 100.0 * sum(1 for v in per_user.values() if sum(v) / len(v) > 3.0) / len(per_user)
    (share,) = spark_rows(ingest.run_high_rater_share_csv(spark, folder))
    assert share[0] == pytest.approx(want)


def test_upsert_movies(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    out = spark_rows(ingest.run_upsert_movies_from_deliveries(spark, folder))
    ids = [r[0] for r in out]
    assert len(ids) == len(set(ids))
    delivered = python_movie_records(folder)
    con = duckdb.connect()
    cat_ids = {r[0] for r in con.execute(
        f"SELECT DISTINCT movie_id FROM read_parquet('{folder}/movies.parquet')").fetchall()}
    assert set(ids) == cat_ids | {r[0] for r in delivered}
    last = {}
    for r in sorted(delivered, key=lambda r: (r[8].split("/")[2], r[8], r[9])):
        last[r[0]] = r
    by_id = {r[0]: r for r in out}
    for mid, r in last.items():
        assert by_id[mid][-1] == "delivery" and by_id[mid][1] == r[1] and by_id[mid][7] == r[7]
    best = {r[0]: r for r in duck_rows("""
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY
            popularity DESC NULLS LAST, revenue DESC NULLS LAST, title ASC NULLS LAST, summary NULLS FIRST,
            release_date NULLS FIRST, duration NULLS FIRST, cost NULLS FIRST) AS rn FROM movies) WHERE rn = 1""",
        folder)}
    kept = [r for r in out if r[-1] == "catalogue"]
    assert kept and {r[0] for r in kept} == set(best) - set(last)
    for r in kept:
        assert r[:-1] == best[r[0]][:-1]


def test_upsert_ratings_and_append_genres(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    out = spark_rows(ingest.run_upsert_ratings_from_deliveries(spark, folder))
    keys = [(r[0], r[1]) for r in out]
    assert len(keys) == len(set(keys))
    last = {}
    for r in sorted(python_rating_records(folder), key=lambda r: (r[4].split("/")[2], r[4], r[5])):
        last[(r[0], r[1])] = r
    by_key = {(r[0], r[1]): r for r in out}
    for k, r in last.items():
        assert by_key[k][2] == r[2] and by_key[k][3] == r[3] and by_key[k][4] == "delivery"
    genres = spark_rows(ingest.run_append_genre_deliveries(spark, folder))
    pairs = [(r[0], r[1]) for r in genres]
    assert len(pairs) == len(set(pairs))
    delivered = {(r[0], r[1]) for r in python_genre_records(folder)}
    con = duckdb.connect()
    table = set(con.execute(f"SELECT DISTINCT movie_id, genre FROM read_parquet('{folder}/movie_genres.parquet') "
                            "WHERE genre IS NOT NULL").fetchall())
    assert set(pairs) == table | delivered
    assert all(r[2] == ((r[0], r[1]) in table) for r in genres)


def test_duplicate_delivery_files(spark, data_dir):
    for folder in _folders(data_dir):
        assert_same(ingest.run_duplicate_delivery_files(spark, folder),
                    ingest.DUPLICATE_DELIVERY_FILES_SQL, folder)


def test_conversion_refuses_to_overwrite(spark, data_dir, scratch_dir):
    lines = catalog(spark, os.path.join(data_dir, "sf0.01")).landing_lines
    out = os.path.join(scratch_dir, "converted")
    first = {r["feed"]: (r["n_rows"], r["n_rejected"]) for r in ingest.convert_deliveries(lines, out).collect()}
    assert first["ratings"][0] == len(python_rating_records(os.path.join(data_dir, "sf0.01")))
    with pytest.raises(FileExistsError):
        ingest.convert_deliveries(lines, out)
    only_ratings = os.path.join(scratch_dir, "partly")
    ingest.ingest_feed(lines, "ratings", only_ratings)
    with pytest.raises(FileExistsError):
        ingest.convert_deliveries(lines, only_ratings)
    assert not os.path.exists(os.path.join(only_ratings, "movies"))
    again = {r["feed"]: (r["n_rows"], r["n_rejected"])
             for r in ingest.convert_deliveries(lines, out, overwrite=True).collect()}
    assert again == first


def test_incremental_ingest_resumes_exactly_once(spark, data_dir, scratch_dir):
    lines = catalog(spark, os.path.join(data_dir, "sf0.01")).landing_lines
    once = os.path.join(scratch_dir, "once")
    stopped = os.path.join(scratch_dir, "stopped")
    full = sorted(spark_rows(ingest.incremental_delivery_ingest(lines, once)))
    ingest.incremental_delivery_ingest(lines, stopped, max_files=1)
    ingest.incremental_delivery_ingest(lines, stopped, max_files=2)
    resumed = sorted(spark_rows(ingest.incremental_delivery_ingest(lines, stopped)))
    assert full == resumed
    for feed in ("movies", "movie_genres", "ratings"):
        a = Counter(spark_rows(spark.read.parquet(f"{once}/tables/{feed}")))
        b = Counter(spark_rows(spark.read.parquet(f"{stopped}/tables/{feed}")))
        assert a == b
    total = {r[0]: r for r in full}
    assert sum(r[3] for r in total.values() if r[1] == "ratings") == len(
        python_rating_records(os.path.join(data_dir, "sf0.01")))


def test_incremental_ingest_writes_one_file_per_delivery_file(spark, data_dir, scratch_dir):
    lines = catalog(spark, os.path.join(data_dir, "sf0.01")).landing_lines
    state = os.path.join(scratch_dir, "few_files")
    report = spark_rows(ingest.incremental_delivery_ingest(lines, state))
    for feed in ("movies", "movie_genres", "ratings"):
        written = spark.read.parquet(f"{state}/tables/{feed}").inputFiles()
        assert len(written) == sum(1 for r in report if r[1] == feed and r[3]), feed


def test_export_round_trip(spark, data_dir, scratch_dir):
    for folder in _folders(data_dir):
        movies = catalog(spark, folder).movies
        back = ingest.export_movies_csv(movies, os.path.join(scratch_dir, os.path.basename(folder)))
        assert Counter(spark_rows(back)) == Counter(spark_rows(movies))


@pytest.mark.parametrize("name", ["ingest_rating_lines", "ingest_genre_lines", "high_rater_share_csv",
                                  "append_genre_deliveries", "upsert_ratings_from_deliveries"])
def test_delivery_jobs_match_sql(spark, data_dir, name):
    run = getattr(ingest, f"run_{name}")
    sql = getattr(ingest, f"{name.upper()}_SQL")
    for folder in _folders(data_dir):
        assert_same(run(spark, folder), sql, folder)


def test_rating_line_formats(spark):
    # Made-up delivery lines covering the accepted spellings and the malformed ones.
    f = "incoming/ratings/2026-12-01/batch-1.csv"
    lines = [
        "﻿1,10,4.0,1700000000", "", "2,10, 4.0 ,1700000001", "3,10,4,1700000002", "4,10,4.00,1700000003",
        "5,10,n/a,1700000004", "6,10,NaN,1700000005", "7,10,five,1700000006", "8,10,4,5,1700000007",
        "9,10,4.0,2026-12-01", "u10,10,4.0,1700000009", "11,10,0.25,1700000010", "12,10,5.0,1700000011",
        "13,10,1e400,1700000012", "14,10,3.5",
    ]
    df = spark.createDataFrame([(i, f, i + 1, t) for i, t in enumerate(lines)],
                               "line_id bigint, file_name string, line_no int, line string")
    from marquee.sources.delivery import rating_rows, split_rows
    valid, rejected = split_rows(rating_rows(df))
    got = {r["user_id"]: (r["rating"], r["line_no"]) for r in valid.collect()}
    assert got == {1: (4.0, 1), 2: (4.0, 3), 3: (4.0, 4), 4: (4.0, 5), 12: (5.0, 13)}
    reasons = {r["line_no"]: r["reason"] for r in rejected.collect()}
    assert reasons == {6: "bad_rating", 7: "bad_rating", 8: "bad_rating", 9: "field_count",
                       10: "bad_epoch_seconds", 11: "bad_user_id", 12: "rating_out_of_range",
                       14: "bad_rating", 15: "field_count"}


def test_incremental_ingest_replaces_output_left_by_a_crash(spark, data_dir, scratch_dir):
    lines = catalog(spark, os.path.join(data_dir, "sf0.01")).landing_lines
    clean = os.path.join(scratch_dir, "clean")
    crashed = os.path.join(scratch_dir, "crashed")
    ingest.incremental_delivery_ingest(lines, clean)
    ingest.incremental_delivery_ingest(lines, crashed, max_files=1)
    # Simulate a run that wrote part of the next rating file and stopped before
    # recording it as done: a stray partition with a made-up row.
    done = {r["file_name"] for r in spark.read.json(os.path.join(crashed, "done")).collect()}
    nxt = sorted(r[0] for r in duck_rows(
        "SELECT DISTINCT file_name FROM landing_lines WHERE file_name LIKE 'incoming/ratings/%'",
        os.path.join(data_dir, "sf0.01")) if r[0] not in done)[0]
    key = spark.range(1).select(ingest.file_key(F.lit(nxt))).first()[0]
    stray = spark.createDataFrame([(1, 2, 3.0, None, nxt, 1)],
                                  "user_id bigint, movie_id bigint, rating double, rated_at timestamp, "
                                  "file_name string, line_no int")
    stray.write.mode("append").parquet(os.path.join(crashed, "tables", "ratings", f"file_key={key}"))
    ingest.incremental_delivery_ingest(lines, crashed)
    for feed in ("movies", "movie_genres", "ratings"):
        a = Counter(spark_rows(spark.read.parquet(os.path.join(clean, "tables", feed))))
        b = Counter(spark_rows(spark.read.parquet(os.path.join(crashed, "tables", feed))))
        assert a == b, feed
