"""Jobs over summary text: word frequencies, genre-specific words, near-copy detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import word_tokens
from marquee.operators.relational import distinct_genres
from marquee.operators.topk import top_k_per_group
from marquee.sources.tables import catalog


def _summary_items(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, summary) pairs with a non-NULL summary."""
    return movies.where(F.col("summary").isNotNull()).select("movie_id", "summary").distinct()


def summary_word_counts(movies: DataFrame) -> DataFrame:
    """Occurrences and movies of every lower-cased word (runs of Unicode letters and digits)."""
    words = _summary_items(movies).select("movie_id", F.explode(word_tokens("summary")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n_occurrences"),
                                     F.count_distinct("movie_id").alias("n_movies"))


SUMMARY_WORD_COUNTS_SQL = r"""
WITH i AS (SELECT DISTINCT movie_id, summary FROM movies WHERE summary IS NOT NULL),
w AS (SELECT movie_id, lower(unnest(regexp_extract_all(summary, '[\p{L}\p{N}]+'))) AS word FROM i)
SELECT word, count(*) AS n_occurrences, count(DISTINCT movie_id) AS n_movies FROM w GROUP BY word
"""


def top_words_per_genre(movies: DataFrame, movie_genres: DataFrame, k: int = 20,
                        min_movies: int = 5) -> DataFrame:
    """Per genre, the ``k`` summary words most over-represented against all summaries.

    lift = (share of the genre's movies using the word) / (share of all movies
    using it); words used by fewer than ``min_movies`` of the genre's movies
    are left out.
    """
    items = _summary_items(movies)
    with_summary = items.select("movie_id").distinct()
    mw = items.select("movie_id", F.explode(word_tokens("summary")).alias("word")).distinct()
    n_word = mw.groupBy("word").agg(F.count("*").alias("_word_total"))
    total = with_summary.agg(F.count("*").alias("_total"))
    genres = distinct_genres(movie_genres)
    n_genre = with_summary.join(genres, "movie_id").groupBy("genre").agg(F.count("*").alias("_genre_total"))
    ng = (mw.join(genres, "movie_id").groupBy("genre", "word").agg(F.count("*").alias("n_movies"))
          .where(F.col("n_movies") >= min_movies))
    scored = (ng.join(n_genre, "genre").join(n_word, "word").crossJoin(F.broadcast(total))
              .withColumn("lift", (F.col("n_movies") / F.col("_genre_total")) / (F.col("_word_total") / F.col("_total"))))
    ranked = top_k_per_group(scored.select("genre", "word", "n_movies", "lift"), ["genre"],
                             [F.desc("lift"), F.desc("n_movies"), F.asc("word")], k, salt_on=["word"])
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "word", "n_movies", "lift")


TOP_WORDS_PER_GENRE_SQL = r"""
WITH i AS (SELECT DISTINCT movie_id, summary FROM movies WHERE summary IS NOT NULL),
mw AS (SELECT DISTINCT movie_id, lower(unnest(regexp_extract_all(summary, '[\p{L}\p{N}]+'))) AS word FROM i),
ms AS (SELECT DISTINCT movie_id FROM i),
g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL),
nw AS (SELECT word, count(*) AS n FROM mw GROUP BY word),
ng AS (SELECT g.genre, count(*) AS ng FROM ms JOIN g ON ms.movie_id = g.movie_id GROUP BY g.genre),
gw AS (SELECT g.genre, mw.word, count(*) AS c FROM mw JOIN g ON mw.movie_id = g.movie_id
       GROUP BY 1, 2 HAVING count(*) >= 5),
s AS (SELECT gw.genre, gw.word, gw.c, (gw.c / ng.ng) / (nw.n / (SELECT count(*) FROM ms)) AS lift
      FROM gw JOIN ng ON gw.genre = ng.genre JOIN nw ON gw.word = nw.word),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY lift DESC, c DESC, word) AS rk FROM s)
SELECT genre, CAST(rk AS INTEGER) AS rank, word, c AS n_movies, lift FROM r WHERE rk <= 20
"""


def summary_shingles(movies: DataFrame) -> DataFrame:
    """movie_id -> sorted distinct word 3-shingles over its distinct summaries (lower-cased,
    words being runs of non-white-space); summaries under three words add nothing."""
    words = F.transform(F.regexp_extract_all(F.col("summary"), F.lit(r"\S+"), 0), lambda w: F.lower(w))
    per_row = (movies.where(F.col("summary").isNotNull()).select("movie_id", "summary").distinct()
               .select("movie_id", words.alias("w")).where(F.size("w") >= 3))
    shingles = F.transform(F.sequence(F.lit(0), F.size("w") - 3),
                           lambda i: F.concat_ws(" ", F.get(F.col("w"), i), F.get(F.col("w"), i + 1),
                                                 F.get(F.col("w"), i + 2)))
    exploded = per_row.select("movie_id", F.explode(shingles).alias("shingle")).distinct()
    return exploded.groupBy("movie_id").agg(F.array_sort(F.collect_list("shingle")).alias("shingles"))


def near_duplicate_summaries(movies: DataFrame, bands: int = 20, rows_per_band: int = 5,
                             min_similarity: float = 0.5, seed: int = 17) -> DataFrame:
    """Pairs of movies whose summaries are near copies, by MinHash locality-sensitive hashing.

    Movies with exactly the same shingle set are first collapsed into one
    content (a group of copies is paired directly, at similarity 1), so the
    hashing and candidate steps see each distinct text once however many copies
    it has.  Each content gets ``bands * rows_per_band`` min-hashes; contents
    agreeing on every min-hash of some band become candidates, and the exact
    Jaccard similarity of each candidate is computed from the shingle sets.
    With 20 bands of 5, a pair at similarity 0.8 is missed with probability
    below 0.1%; pairs below ``min_similarity`` are dropped after the exact
    check.  No step compares all pairs.
    """
    sh = summary_shingles(movies).withColumn(
        "content", F.sha2(F.array_join("shingles", "\u0000"), 256))
    members = sh.select("movie_id", "content")
    contents = sh.groupBy("content").agg(F.first("shingles").alias("shingles"))
    hashes = F.transform(F.col("shingles"), lambda s: F.xxhash64(s))
    n = bands * rows_per_band
    sig = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                      lambda i: F.array_min(F.transform(F.col("_h"), lambda h: F.xxhash64(h, i, F.lit(seed)))))
    signed = contents.select("content", hashes.alias("_h")).select("content", sig.alias("_sig"))
    band_keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                            lambda b: F.struct(b.alias("band"),
                                               F.xxhash64(F.slice(F.col("_sig"), b * rows_per_band + 1,
                                                                  rows_per_band)).alias("bucket")))
    buckets = signed.select("content", F.explode(band_keys).alias("k")).select("content", "k.band", "k.bucket")
    a = buckets.select(F.col("content").alias("ca"), "band", "bucket")
    b = buckets.select(F.col("content").alias("cb"), "band", "bucket")
    cand = (a.join(b, ["band", "bucket"]).where(F.col("ca") < F.col("cb"))
            .select("ca", "cb").distinct())
    sa = contents.select(F.col("content").alias("ca"), F.col("shingles").alias("_sa"))
    sb = contents.select(F.col("content").alias("cb"), F.col("shingles").alias("_sb"))
    inter = F.size(F.array_intersect("_sa", "_sb"))
    union = F.size("_sa") + F.size("_sb") - inter
    similar = (cand.join(sa, "ca").join(sb, "cb")
               .select("ca", "cb", (inter / union).alias("similarity"))
               .where(F.col("similarity") >= min_similarity))
    ma = members.select(F.col("movie_id").alias("ma"), F.col("content").alias("ca"))
    mb = members.select(F.col("movie_id").alias("mb"), F.col("content").alias("cb"))
    across = similar.join(ma, "ca").join(mb, "cb").select("ma", "mb", "similarity")
    copies = (ma.join(mb, ma["ca"] == mb["cb"]).where(F.col("ma") < F.col("mb"))
              .select("ma", "mb", F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(copies)
    return pairs.select(F.least("ma", "mb").alias("movie_a"), F.greatest("ma", "mb").alias("movie_b"),
                        "similarity")


def run_summary_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return summary_word_counts(catalog(spark, root).movies)


def run_top_words_per_genre(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return top_words_per_genre(c.movies, c.movie_genres)


def run_near_duplicate_summaries(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_summaries(catalog(spark, root).movies)
