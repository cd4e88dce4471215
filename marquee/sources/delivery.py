"""Parse delivered CSV lines (the landing table) into typed, validated rows.

Each landing row is one physical line of a delivery file: ``file_name``,
``line_no`` and the ``line`` text.  Files live under
``incoming/<feed>/<YYYY-MM-DD>/...`` where the feed is ``movies``,
``movie_genres`` or ``ratings``.

* Genre and rating lines are one record each and are split on commas.
* Movie lines are standard CSV: a quoted field may hold commas, doubled
  quotes and line breaks, so one record can span several physical lines.  A
  quote opens a field only at its start; elsewhere in an unquoted field it is
  plain text.  Whether a line starts inside a quoted field follows from the
  lines before it, chained in chunks so that no file is handled by a single task.

Every ``*_rows`` function returns all records of its feed once, typed, with
``reason`` NULL for a valid record and else the first reason that applies, and
``text`` for the rejected ones; :func:`split_rows` parts the two.  All checks are built-in column
expressions, so parsing stays inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.sequence import with_record_start

FEEDS = ("movies", "movie_genres", "ratings")

BOM = "﻿"
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# The inside of a quoted field (quotes doubled), and one CSV field: a quoted one, with any
# text after its closing quote belonging to it, or an unquoted one, which does not start with
# a quote.  Possessive quantifiers keep the regex engine from backtracking (and from deep
# recursion) on long summaries.
QUOTED = r'[^"]*+(?:""[^"]*+)*+'
CSV_FIELD = rf'(?:"{QUOTED}"[^,]*+|(?!")[^,]*+)'
CSV_RECORD = rf"^{CSV_FIELD}(?:,{CSV_FIELD})*+\z"
# Lines that end inside a quoted field when they start outside one, and when they start inside one.
OPENS_QUOTED = rf'^(?:{CSV_FIELD},)*+"{QUOTED}\z'
KEEPS_QUOTED = rf'^{QUOTED}(?:\z|"[^,]*+,(?:{CSV_FIELD},)*+"{QUOTED}\z)'
# The largest number of seconds that a timestamp in microseconds can hold.
MAX_EPOCH = (2**63 - 1) // 1_000_000

REJECTED_COLUMNS = ["file_name", "line_no", "text", "reason"]


def path_date(file_name: Column) -> Column:
    """The delivery date written in a file's path (``.../YYYY-MM-DD/...``)."""
    return F.to_date(F.regexp_extract(file_name, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1))


def with_delivery_info(lines: DataFrame) -> DataFrame:
    """Add ``feed`` and ``delivery_date`` from the path, and ``text``: the line with a
    byte-order mark removed when it opens the file."""
    text = F.when(F.col("line_no") == 1, F.regexp_replace("line", f"^{BOM}", "")).otherwise(F.col("line"))
    return lines.select(
        "*",
        F.regexp_extract("file_name", r"^incoming/([^/]+)/", 1).alias("feed"),
        path_date(F.col("file_name")).alias("delivery_date"),
        text.alias("text"))


def feed_lines(landing_lines: DataFrame, feed: str) -> DataFrame:
    """The lines of one feed (the prefix test reaches the Parquet scan as a pushed filter)."""
    return with_delivery_info(landing_lines.where(F.col("file_name").startswith(f"incoming/{feed}/")))


def delivery_order() -> list[Column]:
    """Order in which deliveries supersede each other: date in the path, file name, line."""
    return [F.col("delivery_date"), F.col("file_name"), F.col("line_no")]


def _int(c: Column) -> Column:
    return F.when(c.rlike(INTEGER), c.try_cast("bigint"))


def _finite(c: Column) -> Column:
    """A decimal number as double; NULL when malformed or too large to be finite."""
    x = c.try_cast("double")
    return F.when(c.rlike(DECIMAL) & (F.abs(x) < F.lit(float("inf"))), x)


def _tagged(df: DataFrame, reason: Column, *columns: Column) -> DataFrame:
    """The typed ``columns`` of each record with its place, its reason and, if rejected, its text."""
    return (df.withColumn("reason", reason)
            .select(*columns, "file_name", "line_no", "delivery_date",
                    F.when(F.col("reason").isNotNull(), F.col("text")).alias("text"), "reason"))


def split_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid typed rows (with ``delivery_date``), and rejected records with their text and reason."""
    return (rows.where(F.col("reason").isNull()).drop("text", "reason"),
            rows.where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS))


# ------------------------------------------------------------------ genre lines

def genre_rows(landing_lines: DataFrame) -> DataFrame:
    """Genre lines -> movie_id and genre; genre kept exactly."""
    lines = feed_lines(landing_lines, "movie_genres").where(F.col("text") != "")
    f = lines.withColumn("_f", F.split("text", ",", -1))
    movie_id = _int(F.get(F.col("_f"), 0))
    reason = (F.when(F.size("_f") != 2, F.lit("field_count"))
              .when(movie_id.isNull(), F.lit("bad_movie_id"))
              .when(F.get(F.col("_f"), 1) == "", F.lit("empty_genre")))
    return _tagged(f, reason, movie_id.alias("movie_id"), F.get(F.col("_f"), 1).alias("genre"))


# ----------------------------------------------------------------- rating lines

def rating_rows(landing_lines: DataFrame) -> DataFrame:
    """Rating lines -> user_id, movie_id, rating and rated_at.

    Four comma-separated fields, each may carry surrounding spaces; integer
    ids, a finite rating from 0.5 to 5.0 and integer epoch seconds that a timestamp can hold.
    """
    lines = feed_lines(landing_lines, "ratings").where(F.col("text") != "")
    f = lines.withColumn("_f", F.transform(F.split("text", ",", -1), lambda x: F.trim(x)))
    user, movie = _int(F.get(F.col("_f"), 0)), _int(F.get(F.col("_f"), 1))
    rating, epoch = _finite(F.get(F.col("_f"), 2)), _int(F.get(F.col("_f"), 3))
    epoch = F.when(epoch.between(-MAX_EPOCH, MAX_EPOCH), epoch)
    reason = (F.when(F.size("_f") != 4, F.lit("field_count"))
              .when(user.isNull(), F.lit("bad_user_id"))
              .when(movie.isNull(), F.lit("bad_movie_id"))
              .when(rating.isNull(), F.lit("bad_rating"))
              .when((rating < 0.5) | (rating > 5.0), F.lit("rating_out_of_range"))
              .when(epoch.isNull(), F.lit("bad_epoch_seconds")))
    return _tagged(f, reason, user.alias("user_id"), movie.alias("movie_id"), rating.alias("rating"),
                   F.timestamp_seconds(epoch).alias("rated_at"))


# ------------------------------------------------------------------ movie lines

def movie_records(landing_lines: DataFrame, chunk: int = 4096) -> DataFrame:
    """Physical movie lines grouped into CSV records: (file_name, line_no, delivery_date, text).

    ``line_no`` is the record's first line and ``text`` its lines joined by a
    newline.  Empty lines outside a quoted field are skipped.  ``chunk`` is the
    number of line numbers one task scans at a time.
    """
    lines = feed_lines(landing_lines, "movies")
    lines = lines.select("file_name", "line_no", "delivery_date", "text",
                         F.col("text").rlike(OPENS_QUOTED).alias("_opened"),
                         F.col("text").rlike(KEEPS_QUOTED).alias("_kept"),
                         (F.col("text") == "").alias("_empty"))
    lines = with_record_start(lines, "file_name", "line_no", "_opened", "_kept", "_empty", "_record", chunk)
    lines = lines.where(F.col("_record").isNotNull())
    parts = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    return (lines.groupBy("file_name", "_record")
            .agg(F.first("delivery_date").alias("delivery_date"), parts.alias("_parts"))
            .select("file_name", F.col("_record").cast("int").alias("line_no"), "delivery_date",
                    F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("text")))


def csv_fields(record: Column, missing: Column | None = None) -> Column:
    """The fields of a well-formed CSV record, unquoted, as an array of strings; ``missing``
    stands for an unquoted empty field (by default the empty string)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({CSV_FIELD})"), 1)
    parts = rf'(?s)^"({QUOTED})"(.*+)'

    def unquote(x):
        inner = F.replace(F.regexp_extract(x, parts, 1), F.lit('""'), F.lit('"'))
        return F.when(F.startswith(x, F.lit('"')), F.concat(inner, F.regexp_extract(x, parts, 2))).when(
            x != "", x).otherwise(F.lit("") if missing is None else missing)
    return F.transform(raw, unquote)


def _nullify(c: Column) -> Column:
    return F.when(c != "", c)


def movie_rows(landing_lines: DataFrame, chunk: int = 4096) -> DataFrame:
    """Movie lines -> typed catalogue rows (8 fields); empty fields become NULL."""
    well_formed = F.col("text").rlike(CSV_RECORD)
    r = movie_records(landing_lines, chunk).withColumn("_f", F.when(well_formed, csv_fields(F.col("text"))))
    f = [F.get(F.col("_f"), i) for i in range(8)]
    movie_id, cost, revenue = _int(f[0]), _int(f[5]), _int(f[6])
    popularity = _finite(f[7])
    day = F.try_to_timestamp(F.substring(f[3], 1, 10), F.lit("yyyy-MM-dd")).cast("date")
    reason = (F.when(~well_formed, F.lit("bad_quoting"))
              .when(F.size("_f") != 8, F.lit("field_count"))
              .when(movie_id.isNull(), F.lit("bad_movie_id"))
              .when((f[3] != "") & (~f[3].rlike(ISO_DATE_PREFIX) | day.isNull()), F.lit("bad_release_date"))
              .when((f[5] != "") & cost.isNull(), F.lit("bad_cost"))
              .when((f[6] != "") & revenue.isNull(), F.lit("bad_revenue"))
              .when((f[7] != "") & popularity.isNull(), F.lit("bad_popularity")))
    return _tagged(r, reason, movie_id.alias("movie_id"), _nullify(f[1]).alias("title"),
                   _nullify(f[2]).alias("summary"), F.when(f[3] != "", day).alias("release_date"),
                   _nullify(f[4]).alias("duration"), cost.alias("cost"), revenue.alias("revenue"),
                   popularity.alias("popularity"))


PARSERS = {"movies": movie_rows, "movie_genres": genre_rows, "ratings": rating_rows}

OUTPUT_COLUMNS = {
    "movies": ["movie_id", "title", "summary", "release_date", "duration", "cost", "revenue",
               "popularity", "file_name", "line_no"],
    "movie_genres": ["movie_id", "genre", "file_name", "line_no"],
    "ratings": ["user_id", "movie_id", "rating", "rated_at", "file_name", "line_no"],
}


def feed_rows(landing_lines: DataFrame, feed: str) -> DataFrame:
    """All records of one feed, typed and tagged (see :func:`split_rows`)."""
    if feed not in PARSERS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {FEEDS}")
    return PARSERS[feed](landing_lines)
