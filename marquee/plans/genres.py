"""Jobs that combine ratings or the catalogue with the genre table.

Ratings are the large side everywhere.  Whenever a figure can be built from
per-movie partials (counts, sums, per-value counts) the ratings are reduced to
one row per movie -- or per (movie, year) -- before they meet the genre table,
so the join and every later shuffle are sized by the catalogue rather than by
the ratings.  Joins against movie-sized tables are left unhinted: they are
broadcast when their measured size is small and otherwise stay sort-merge joins.
Where single ratings are joined, the movie-sized side is written down first, so
that the partition of a very often rated movie can be split.  Figures per user and
genre shuffle each rating once, by user and with its movie's genres in one list; the
genres are told apart only where all ratings of the user have met.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import (
    fn_period_bucket, fn_year, space_word_count, utc_year, whitespace_word_count,
)
from marquee.operators.joins import join_stored
from marquee.operators.parts import in_parts
from marquee.operators.relational import (
    agg_collect_list, distinct_genres, filter_year_range, first_release_year,
    movie_profile, top_by_count,
)
from marquee.operators.topk import top_k_per_group
from marquee.session import stored
from marquee.sources.tables import catalog

HALF_STARS = [x / 2 for x in range(1, 11)]


def _rated(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull())


def movie_means(ratings: DataFrame) -> DataFrame:
    """movie_id -> mean of its non-NULL ratings (repeats included)."""
    return _rated(ratings).groupBy("movie_id").agg(F.avg("rating").alias("mean"))


def genre_lists(pairs: DataFrame) -> DataFrame:
    """``movie_id`` and ``genres``, the list of the movie's genres; repeated pairs stay."""
    return pairs.groupBy("movie_id").agg(F.collect_list("genre").alias("genres"))


def rated_genres_by_user(rated: DataFrame, per_movie: DataFrame, totals: bool = False, how: str = "inner") -> DataFrame:
    """One row per rating and ``genre`` of its movie, all rows of a user in one partition.

    ``per_movie`` has one row per movie with its list ``genres``.  With ``totals`` each rating
    also has a row without a genre; with ``how="left"`` also one whose movie has none."""
    j = join_stored(rated, per_movie, "movie_id", how, "movie_genre_lists", hashed=True)
    j = in_parts(j, rated.count(), "user_id")
    genres = F.col("genres")
    if totals:
        genres = F.array_append(F.coalesce(genres, F.array().cast("array<string>")), F.lit(None).cast("string"))
    return j.withColumn("genre", F.explode(genres)).drop("genres")


# ---------------------------------------------------------------- genre rating

def genre_rating(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per genre, the unweighted mean of per-movie mean ratings and the number of rated movies.

    Genre pairs are a set; movies absent from the catalogue count.
    """
    j = movie_means(ratings).join(distinct_genres(movie_genres), "movie_id")
    return j.groupBy("genre").agg(F.avg("mean").alias("avg_rating"),
                                  F.count("*").alias("n_movies"))


GENRE_RATING_SQL = """
WITH m AS (SELECT movie_id, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL)
SELECT g.genre, avg(m.mean) AS avg_rating, count(*) AS n_movies
FROM m JOIN g ON m.movie_id = g.movie_id GROUP BY g.genre
"""


def genre_rating_bag(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """The bag form: movie means summed over every genre row, divided by distinct rated movies.

    A repeated pair adds its mean twice to the numerator only.
    """
    g = movie_genres.where(F.col("genre").isNotNull()).select("movie_id", "genre")
    j = movie_means(ratings).join(g, "movie_id")
    return j.groupBy("genre").agg(
        (F.sum("mean") / F.count_distinct("movie_id")).alias("avg_rating"),
        F.count_distinct("movie_id").alias("n_movies"))


GENRE_RATING_BAG_SQL = """
WITH m AS (SELECT movie_id, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT g.genre, sum(m.mean) / count(DISTINCT g.movie_id) AS avg_rating,
       count(DISTINCT g.movie_id) AS n_movies
FROM m JOIN movie_genres g ON m.movie_id = g.movie_id WHERE g.genre IS NOT NULL GROUP BY g.genre
"""


# ------------------------------------------------------ summary length by period

def summary_length_by_period(movies: DataFrame, movie_genres: DataFrame, genre: str = "Drama",
                             start: int = 2000, end: int = 2019, width: int = 5) -> DataFrame:
    """Mean summary length in words of one genre's movies per release period.

    A movie row counts once if its id has the genre (a semi join, so repeated
    pairs do not multiply).  Words are the pieces of the summary split on the
    single space character; a NULL summary is one word.
    """
    tagged = movie_genres.where(F.col("genre") == F.lit(genre)).select("movie_id")
    items = filter_year_range(movies.where(F.col("release_date").isNotNull()),
                              "release_date", start, end)
    items = items.join(tagged, "movie_id", "left_semi")
    period = fn_period_bucket(fn_year("release_date"), start, end, width)
    return (items.select(period.alias("period"),
                         space_word_count("summary", null_as_empty=True).alias("words"))
            .groupBy("period").agg(F.avg("words").alias("avg_words")))


def _period_case(start: int, end: int, width: int) -> str:
    arms = " ".join(
        f"WHEN year(release_date) BETWEEN {lo} AND {lo + width - 1} THEN '{lo}-{lo + width - 1}'"
        for lo in range(start, end + 1, width))
    return f"CASE {arms} END"


SUMMARY_LENGTH_BY_PERIOD_SQL = f"""
SELECT {_period_case(2000, 2019, 5)} AS period,
       avg(length(coalesce(summary, '')) - length(replace(coalesce(summary, ''), ' ', '')) + 1) AS avg_words
FROM movies
WHERE release_date IS NOT NULL AND year(release_date) BETWEEN 2000 AND 2019
  AND movie_id IN (SELECT movie_id FROM movie_genres WHERE genre = 'Drama')
GROUP BY 1
"""


def summary_length_by_period_bag(movies: DataFrame, movie_genres: DataFrame, genre: str = "Drama",
                                 start: int = 2000, end: int = 2019, width: int = 5) -> DataFrame:
    """The bag form: repeated pairs multiply, a NULL summary adds no words but stays in the
    denominator, and years after ``end`` form a NULL period."""
    tagged = movie_genres.where(F.col("genre") == F.lit(genre)).select("movie_id")
    items = filter_year_range(movies.where(F.col("release_date").isNotNull()), "release_date", start)
    items = items.join(tagged, "movie_id")
    period = fn_period_bucket(fn_year("release_date"), start, end, width)
    return (items.select(period.alias("period"),
                         space_word_count("summary", null_as_empty=False).alias("words"))
            .groupBy("period")
            .agg((F.sum("words") / F.count("*")).alias("avg_words")))


SUMMARY_LENGTH_BY_PERIOD_BAG_SQL = f"""
SELECT {_period_case(2000, 2019, 5)} AS period,
       CAST(sum(length(summary) - length(replace(summary, ' ', '')) + 1) AS DOUBLE) / count(*) AS avg_words
FROM movies m JOIN movie_genres g ON m.movie_id = g.movie_id
WHERE g.genre = 'Drama' AND release_date IS NOT NULL AND year(release_date) >= 2000
GROUP BY 1
"""


# ---------------------------------------------------------------- genre top rater

def rating_extremes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: the number of rows and the best and worst rated movie title.

    Best is the highest rating, then the higher popularity (NULL lowest), then
    the lowest movie_id; worst the lowest rating with the same tie-breaks.
    """
    pop = F.coalesce(F.col("popularity"), F.lit(float("-inf")))
    pop_missing = F.col("popularity").isNull()
    best = F.min_by(F.struct("title", "rating"),
                    F.struct(-F.col("rating"), pop_missing, -pop, F.col("movie_id")))
    worst = F.min_by(F.struct("title", "rating"),
                     F.struct(F.col("rating"), pop_missing, -pop, F.col("movie_id")))
    return (rows.groupBy(*keys).agg(F.count("*").alias("n_ratings"), best.alias("_b"), worst.alias("_w"))
            .select(*keys, "n_ratings", F.col("_b.title").alias("favorite_title"),
                    F.col("_b.rating").alias("max_rating"),
                    F.col("_w.title").alias("least_favorite_title"),
                    F.col("_w.rating").alias("min_rating")))


def catalogue_genres(movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """The distinct genres of each catalogue movie, with its best-known title and popularity."""
    return distinct_genres(movie_genres).join(
        movie_profile(movies).select("movie_id", "title", "popularity"), "movie_id")


def _genre_winners(rated: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre the user with the most ratings: one row per genre, written down so that the
    ratings can be filtered by it without being shuffled."""
    counts = (rated.select("user_id", "movie_id").join(genres.select("movie_id", "genre"), "movie_id")
              .groupBy("genre", "user_id").agg(F.count("*").alias("n_ratings")))
    return stored(top_by_count(counts, ["genre"], "user_id", "n_ratings"), "genre_winners")


def genre_top_rater(ratings: DataFrame, movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per genre, the user with the most ratings there and their best and worst rated movie.

    Only catalogue movies count; a rating belongs to each distinct genre of its
    movie.  Every (genre, user) is counted with a hash aggregate and one winner
    is picked per genre.  Only the winners' own ratings are then joined to the
    genres again to find the extremes.
    """
    rated = _rated(ratings).select("user_id", "movie_id", "rating")
    genres = stored(catalogue_genres(movies, movie_genres), "catalogue_genres")
    winners = _genre_winners(rated, genres).select("genre", "user_id")
    mine = rated.join(winners, "user_id").join(genres, ["movie_id", "genre"])
    return rating_extremes(mine, ["genre", "user_id"]).select("genre", "user_id", "n_ratings", "favorite_title", "max_rating",
                      "least_favorite_title", "min_rating")


MOVIE_PROFILE_CTE = """
prof AS (
  SELECT movie_id, popularity, title, release_date FROM (
    SELECT movie_id, max(popularity) OVER (PARTITION BY movie_id) AS popularity, title, release_date,
           row_number() OVER (PARTITION BY movie_id
                              ORDER BY popularity DESC NULLS LAST, title ASC NULLS LAST) AS rn
    FROM movies) WHERE rn = 1)
"""

GENRE_TOP_RATER_SQL = f"""
WITH {MOVIE_PROFILE_CTE},
g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL),
r AS (SELECT g.genre, x.user_id, x.movie_id, x.rating, prof.title, prof.popularity
      FROM ratings x JOIN g ON x.movie_id = g.movie_id JOIN prof ON x.movie_id = prof.movie_id
      WHERE x.rating IS NOT NULL),
c AS (SELECT genre, user_id, count(*) AS n FROM r GROUP BY genre, user_id),
w AS (SELECT genre, user_id, n FROM (
        SELECT *, row_number() OVER (PARTITION BY genre ORDER BY n DESC, user_id) AS rn FROM c) WHERE rn = 1),
b AS (SELECT r.genre, r.title, r.rating,
             row_number() OVER (PARTITION BY r.genre ORDER BY r.rating DESC, r.popularity DESC NULLS LAST, r.movie_id) AS rb,
             row_number() OVER (PARTITION BY r.genre ORDER BY r.rating ASC, r.popularity DESC NULLS LAST, r.movie_id) AS rw
      FROM r JOIN w ON r.genre = w.genre AND r.user_id = w.user_id)
SELECT w.genre, w.user_id, w.n AS n_ratings, best.title AS favorite_title, best.rating AS max_rating,
       worst.title AS least_favorite_title, worst.rating AS min_rating
FROM w JOIN b best ON best.genre = w.genre AND best.rb = 1
       JOIN b worst ON worst.genre = w.genre AND worst.rw = 1
"""


def genre_top_rater_bag(ratings: DataFrame, movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """The bag form: counts and extremes from ratings joined to every genre row (repeats
    multiply, unknown movies count); titles are looked up afterwards among catalogue movies
    at the extreme ratings, and a genre whose extreme has no catalogue movie is dropped."""
    g = movie_genres.where(F.col("genre").isNotNull()).select("movie_id", "genre")
    rated = _rated(ratings).select("user_id", "movie_id", "rating")
    mine = rated.join(_genre_winners(rated, g), "user_id").join(g, ["movie_id", "genre"], "left_semi")
    profile = movie_profile(movies).select("movie_id", "title", "popularity", F.lit(True).alias("_known"))
    pop = F.coalesce(F.col("popularity"), F.lit(float("-inf")))
    tie = [F.col("popularity").isNull(), -pop, F.col("movie_id")]
    # min_by skips rows whose ordering is NULL, so only catalogue movies are candidates.
    best = F.min_by(F.struct("title", "rating"), F.when(F.col("_known"), F.struct(-F.col("rating"), *tie)))
    worst = F.min_by(F.struct("title", "rating"), F.when(F.col("_known"), F.struct(F.col("rating"), *tie)))
    ext = (mine.join(profile, "movie_id", "left")
           .groupBy("genre", "user_id", "n_ratings")
           .agg(F.max("rating").alias("max_rating"), F.min("rating").alias("min_rating"),
                best.alias("_b"), worst.alias("_w")))
    return (ext.where((F.col("_b.rating") == F.col("max_rating")) & (F.col("_w.rating") == F.col("min_rating")))
            .select("genre", "user_id", "n_ratings", F.col("_b.title").alias("favorite_title"), "max_rating",
                    F.col("_w.title").alias("least_favorite_title"), "min_rating"))


GENRE_TOP_RATER_BAG_SQL = f"""
WITH {MOVIE_PROFILE_CTE},
r AS (SELECT g.genre, x.user_id, x.movie_id, x.rating
      FROM ratings x JOIN movie_genres g ON x.movie_id = g.movie_id
      WHERE x.rating IS NOT NULL AND g.genre IS NOT NULL),
c AS (SELECT genre, user_id, count(*) AS n FROM r GROUP BY genre, user_id),
w AS (SELECT genre, user_id, n FROM (
        SELECT *, row_number() OVER (PARTITION BY genre ORDER BY n DESC, user_id) AS rn FROM c) WHERE rn = 1),
s AS (SELECT r.genre, max(r.rating) AS hi, min(r.rating) AS lo
      FROM r JOIN w ON r.genre = w.genre AND r.user_id = w.user_id GROUP BY r.genre),
k AS (SELECT r.genre, r.rating, r.movie_id, prof.title, prof.popularity
      FROM r JOIN w ON r.genre = w.genre AND r.user_id = w.user_id JOIN prof ON r.movie_id = prof.movie_id),
f AS (SELECT k.genre, arg_min(k.title, (k.popularity IS NULL, -k.popularity, k.movie_id)) AS t
      FROM k JOIN s ON k.genre = s.genre AND k.rating = s.hi GROUP BY k.genre),
l AS (SELECT k.genre, arg_min(k.title, (k.popularity IS NULL, -k.popularity, k.movie_id)) AS t
      FROM k JOIN s ON k.genre = s.genre AND k.rating = s.lo GROUP BY k.genre)
SELECT w.genre, w.user_id, w.n AS n_ratings, f.t AS favorite_title, s.hi AS max_rating,
       l.t AS least_favorite_title, s.lo AS min_rating
FROM w JOIN s ON w.genre = s.genre JOIN f ON w.genre = f.genre JOIN l ON w.genre = l.genre
"""


# ------------------------------------------------------------ genre x ratings

def _movie_rating_partials(ratings: DataFrame, *extra_keys) -> DataFrame:
    """Per movie (and extra keys): row count and rating sum of the non-NULL ratings."""
    return (_rated(ratings).groupBy("movie_id", *extra_keys)
            .agg(F.count("*").alias("_n"), F.sum("rating").alias("_s")))


def genre_year_rating(ratings: DataFrame, movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Mean rating and rating count per genre and (earliest) release year of the movie."""
    parts = _movie_rating_partials(ratings)
    j = parts.join(first_release_year(movies), "movie_id").join(distinct_genres(movie_genres), "movie_id")
    return j.groupBy("genre", "year").agg(
        F.sum("_n").alias("n_ratings"), F.count("*").alias("n_movies"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"))


GENRE_YEAR_RATING_SQL = """
WITH y AS (SELECT movie_id, CAST(year(min(release_date)) AS BIGINT) AS year FROM movies
           WHERE release_date IS NOT NULL GROUP BY movie_id),
g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL)
SELECT g.genre, y.year, count(*) AS n_ratings, count(DISTINCT r.movie_id) AS n_movies, avg(r.rating) AS avg_rating
FROM ratings r JOIN y ON r.movie_id = y.movie_id JOIN g ON r.movie_id = g.movie_id
WHERE r.rating IS NOT NULL GROUP BY g.genre, y.year
"""


def _star_col(v: float) -> str:
    whole, half = divmod(int(round(v * 10)), 10)
    return f"r_{whole}_{half}"


def genre_rating_distribution(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Rating counts per genre for each half-star value, one column per value.

    Each movie's ratings are first reduced to ten per-value counts, so the join
    with the genre table is movie-sized.
    """
    r = F.col("rating")
    per_movie = ratings.where(r.isin(HALF_STARS)).groupBy("movie_id").agg(
        *[F.count_if(r == F.lit(v)).alias(_star_col(v)) for v in HALF_STARS])
    j = per_movie.join(distinct_genres(movie_genres), "movie_id")
    return j.groupBy("genre").agg(*[F.sum(_star_col(v)).alias(_star_col(v)) for v in HALF_STARS])


GENRE_RATING_DISTRIBUTION_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL)
SELECT g.genre, {cols}
FROM ratings r JOIN g ON r.movie_id = g.movie_id
WHERE r.rating IN ({vals}) GROUP BY g.genre
""".format(cols=", ".join(f"count(*) FILTER (WHERE r.rating = {v}) AS {_star_col(v)}" for v in HALF_STARS),
           vals=", ".join(str(v) for v in HALF_STARS))


def genre_year_rollup(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Rating counts by genre and UTC rating year, with per-genre subtotals and a grand total."""
    timed = ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
    parts = timed.groupBy("movie_id", utc_year("rated_at").alias("year")).agg(F.count("*").alias("_n"))
    j = parts.join(distinct_genres(movie_genres), "movie_id")
    level = (F.when(F.grouping_id() == 0, F.lit("cell"))
             .when(F.grouping_id() == 1, F.lit("genre")).otherwise(F.lit("total")))
    return (j.rollup("genre", "year")
            .agg(F.sum("_n").alias("n_ratings"), level.alias("level"))
            .select("genre", "year", "level", "n_ratings"))


GENRE_YEAR_ROLLUP_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL),
c AS (SELECT g.genre, CAST(year(r.rated_at AT TIME ZONE 'UTC') AS BIGINT) AS year, count(*) AS n
      FROM ratings r JOIN g ON r.movie_id = g.movie_id
      WHERE r.rating IS NOT NULL AND r.rated_at IS NOT NULL GROUP BY 1, 2)
SELECT genre, year, 'cell' AS level, n AS n_ratings FROM c
UNION ALL SELECT genre, NULL, 'genre', sum(n) FROM c GROUP BY genre
UNION ALL SELECT NULL, NULL, 'total', sum(n) FROM c
"""


def genre_yearly_trend(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per genre and UTC rating year: ratings, mean, the previous year's count and the growth."""
    timed = ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
    parts = (timed.groupBy("movie_id", utc_year("rated_at").alias("year"))
             .agg(F.count("*").alias("_n"), F.sum("rating").alias("_s")))
    t = (parts.join(distinct_genres(movie_genres), "movie_id").groupBy("genre", "year")
         .agg(F.sum("_n").alias("n_ratings"), (F.sum("_s") / F.sum("_n")).alias("avg_rating")))
    prev = t.select("genre", (F.col("year") + 1).alias("year"), F.col("n_ratings").alias("_prev"))
    first = t.groupBy("genre").agg(F.min("year").alias("_first"))
    prev_n = F.when(F.col("year") == F.col("_first"), F.lit(None).cast("bigint")) \
        .otherwise(F.coalesce(F.col("_prev"), F.lit(0).cast("bigint")))
    out = t.join(prev, ["genre", "year"], "left").join(first, "genre").withColumn("prev_n", prev_n)
    growth = F.when(F.col("prev_n") > 0,
                    (F.col("n_ratings") - F.col("prev_n")) * F.lit(100.0) / F.col("prev_n"))
    return out.select("genre", "year", "n_ratings", "avg_rating", "prev_n", growth.alias("growth"))


GENRE_YEARLY_TREND_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL),
t AS (SELECT g.genre, CAST(year(r.rated_at AT TIME ZONE 'UTC') AS BIGINT) AS year, count(*) AS n, avg(r.rating) AS a
      FROM ratings r JOIN g ON r.movie_id = g.movie_id
      WHERE r.rating IS NOT NULL AND r.rated_at IS NOT NULL GROUP BY 1, 2),
f AS (SELECT genre, min(year) AS fy FROM t GROUP BY genre),
x AS (SELECT t.genre, t.year, t.n, t.a,
             CASE WHEN t.year = f.fy THEN NULL ELSE coalesce(p.n, 0) END AS prev_n
      FROM t JOIN f ON t.genre = f.genre LEFT JOIN t p ON p.genre = t.genre AND p.year = t.year - 1)
SELECT genre, year, n AS n_ratings, a AS avg_rating, prev_n,
       CASE WHEN prev_n > 0 THEN (n - prev_n) * 100.0 / prev_n END AS growth FROM x
"""


def distinct_raters_per_genre(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Exact distinct users and rating rows per genre."""
    rows = rated_genres_by_user(_rated(ratings).select("user_id", "movie_id"), genre_lists(distinct_genres(movie_genres)))
    per_user = rows.groupBy("user_id", "genre").agg(F.count("*").alias("_n"))
    return per_user.groupBy("genre").agg(F.count("user_id").alias("n_users"), F.sum("_n").alias("n_ratings"))


DISTINCT_RATERS_PER_GENRE_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL)
SELECT g.genre, count(DISTINCT r.user_id) AS n_users, count(*) AS n_ratings
FROM ratings r JOIN g ON r.movie_id = g.movie_id WHERE r.rating IS NOT NULL GROUP BY g.genre
"""


def _user_genre_partials(ratings: DataFrame, movie_genres: DataFrame, how: str) -> DataFrame:
    """Per (user, genre): rating rows and their mean, each rating counted in every genre of its
    movie.  The row without a genre is about all ratings of the user, with ``how="inner"`` about
    those whose movie has a genre."""
    rated = _rated(ratings).where(F.col("user_id").isNotNull()).select("user_id", "movie_id", "rating")
    rows = rated_genres_by_user(rated, genre_lists(distinct_genres(movie_genres)), True, how)
    return rows.groupBy("user_id", "genre").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating"))


def user_favorite_genre(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Each user's most-rated genre (then higher mean, then lowest text) and its share of the
    user's rows that have a genre."""
    ug = _user_genre_partials(ratings, movie_genres, "inner")
    named = F.col("genre").isNotNull()
    # min_by skips rows whose ordering is NULL, here the user's total.
    best = F.min_by(F.struct("genre", "n_ratings", "avg_rating"),
                    F.when(named, F.struct(-F.col("n_ratings"), -F.col("avg_rating"), F.col("genre"))))
    fav = ug.groupBy("user_id").agg(best.alias("_f"), F.max(F.when(~named, F.col("n_ratings"))).alias("_rows"))
    return fav.select("user_id", "_f.*", (F.col("_f.n_ratings") * F.lit(100.0) / F.col("_rows")).alias("share"))


USER_FAVORITE_GENRE_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL),
r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
ug AS (SELECT r.user_id, g.genre, count(*) AS n, avg(r.rating) AS a FROM r JOIN g ON r.movie_id = g.movie_id
       GROUP BY 1, 2),
b AS (SELECT user_id, count(*) AS rows FROM r WHERE movie_id IN (SELECT movie_id FROM g) GROUP BY user_id),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, a DESC, genre) AS rn
      FROM ug) WHERE rn = 1)
SELECT f.user_id, f.genre, f.n AS n_ratings, f.a AS avg_rating, f.n * 100.0 / b.rows AS share
FROM f JOIN b ON f.user_id = b.user_id
"""


def user_genre_affinity(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per user and genre: rating count, mean, and lift over the user's overall mean."""
    ug = _user_genre_partials(ratings, movie_genres, "left")
    overall = F.max(F.when(F.col("genre").isNull(), F.col("avg_rating"))).over(Window.partitionBy("user_id"))
    return (ug.withColumn("_ua", overall).where(F.col("genre").isNotNull())
            .select("user_id", "genre", "n_ratings", "avg_rating",
                    (F.col("avg_rating") - F.col("_ua")).alias("lift")))


USER_GENRE_AFFINITY_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL),
r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
u AS (SELECT user_id, avg(rating) AS ua FROM r GROUP BY user_id)
SELECT r.user_id, g.genre, count(*) AS n_ratings, avg(r.rating) AS avg_rating, avg(r.rating) - any_value(u.ua) AS lift
FROM r JOIN g ON r.movie_id = g.movie_id JOIN u ON r.user_id = u.user_id GROUP BY 1, 2
"""


def top_rated_movies_per_genre(ratings: DataFrame, movies: DataFrame, movie_genres: DataFrame,
                               k: int = 10, min_ratings: int = 20) -> DataFrame:
    """Per genre, the ``k`` best-rated catalogue movies among those with ``min_ratings`` ratings."""
    profile = movie_profile(movies).select("movie_id", "title")
    stats = (_rated(ratings).groupBy("movie_id")
             .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating"))
             .where(F.col("n_ratings") >= min_ratings))
    cand = stats.join(profile, "movie_id").join(distinct_genres(movie_genres), "movie_id")
    ranked = top_k_per_group(cand, ["genre"], [F.desc("avg_rating"), F.desc("n_ratings"),
                                                F.asc("movie_id")], k, salt_on=["movie_id"])
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title",
                         "n_ratings", "avg_rating")


TOP_RATED_MOVIES_PER_GENRE_SQL = f"""
WITH {MOVIE_PROFILE_CTE},
g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL),
s AS (SELECT movie_id, count(*) AS n, avg(rating) AS a FROM ratings WHERE rating IS NOT NULL
      GROUP BY movie_id HAVING count(*) >= 20),
c AS (SELECT g.genre, s.movie_id, prof.title, s.n, s.a,
             row_number() OVER (PARTITION BY g.genre ORDER BY s.a DESC, s.n DESC, s.movie_id) AS rk
      FROM s JOIN prof ON s.movie_id = prof.movie_id JOIN g ON s.movie_id = g.movie_id)
SELECT genre, CAST(rk AS INTEGER) AS rank, movie_id, title, n AS n_ratings, a AS avg_rating FROM c WHERE rk <= 10
"""


# ------------------------------------------------------------- genre table only

def distinct_genre_pairs(movie_genres: DataFrame) -> DataFrame:
    """Distinct (movie, genre) pairs, NULL genre included, with their number of copies."""
    return movie_genres.groupBy("movie_id", "genre").agg(F.count("*").alias("n_copies"))


DISTINCT_GENRE_PAIRS_SQL = """
SELECT movie_id, genre, count(*) AS n_copies FROM movie_genres GROUP BY movie_id, genre
"""


def movie_genre_lists(movie_genres: DataFrame) -> DataFrame:
    """Each movie's non-NULL genres as one ascending list, repeated pairs kept."""
    lists = agg_collect_list(movie_genres, ["movie_id"], "genre", "genres")
    return lists.select("movie_id", "genres", F.size("genres").cast("bigint").alias("n_genres"))


MOVIE_GENRE_LISTS_SQL = """
SELECT movie_id, coalesce(list_sort(list(genre) FILTER (WHERE genre IS NOT NULL)), []) AS genres,
       count(genre) AS n_genres
FROM movie_genres GROUP BY movie_id
"""


def genre_cooccurrence(movie_genres: DataFrame) -> DataFrame:
    """Movies carrying each unordered pair of different genres together."""
    g = distinct_genres(movie_genres)
    a = g.select("movie_id", F.col("genre").alias("genre_a"))
    b = g.select("movie_id", F.col("genre").alias("genre_b"))
    return (a.join(b, "movie_id").where(F.col("genre_a") < F.col("genre_b"))
            .groupBy("genre_a", "genre_b").agg(F.count("*").alias("n_movies")))


GENRE_COOCCURRENCE_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre GROUP BY 1, 2
"""


def fold_genre(c) -> F.Column:
    """Outer white space removed, inner runs of white space made one space, lower-cased."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def genre_spelling_variants(movie_genres: DataFrame) -> DataFrame:
    """Genre names that collide with another name after folding case and white space,
    each with the most used spelling of its folded form."""
    counts = (movie_genres.where(F.col("genre").isNotNull())
              .groupBy("genre").agg(F.count("*").alias("n_rows"))
              .withColumn("_fold", fold_genre(F.col("genre"))))
    canon = (counts.groupBy("_fold")
             .agg(F.count("*").alias("_k"),
                  F.min_by("genre", F.struct(-F.col("n_rows"), F.col("genre"))).alias("canonical"))
             .where(F.col("_k") >= 2))
    return counts.join(canon, "_fold").select("genre", "canonical", "n_rows")


GENRE_SPELLING_VARIANTS_SQL = r"""
WITH c AS (SELECT genre, count(*) AS n,
                  lower(regexp_replace(regexp_replace(genre, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS f
           FROM movie_genres WHERE genre IS NOT NULL GROUP BY genre),
k AS (SELECT f, arg_min(genre, (-n, genre)) AS canonical FROM c GROUP BY f HAVING count(*) >= 2)
SELECT c.genre, k.canonical, c.n AS n_rows FROM c JOIN k ON c.f = k.f
"""


def summary_length_by_genre(movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Mean and maximum summary length (runs of non-white-space) per genre."""
    items = (movies.where(F.col("summary").isNotNull() & (F.col("summary") != ""))
             .select("movie_id", "summary").distinct()
             .select("movie_id", whitespace_word_count("summary").alias("words")))
    j = items.join(distinct_genres(movie_genres), "movie_id")
    return j.groupBy("genre").agg(F.count("*").alias("n_movies"), F.avg("words").alias("avg_words"),
                                  F.max("words").alias("max_words"))


SUMMARY_LENGTH_BY_GENRE_SQL = r"""
WITH i AS (SELECT DISTINCT movie_id, summary FROM movies WHERE summary IS NOT NULL AND summary <> ''),
w AS (SELECT movie_id, CAST(len(regexp_extract_all(summary, '\S+')) AS BIGINT) AS words FROM i),
g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL)
SELECT g.genre, count(*) AS n_movies, avg(words) AS avg_words, max(words) AS max_words
FROM w JOIN g ON w.movie_id = g.movie_id GROUP BY g.genre
"""


# --------------------------------------------------------------------- entry points

def run_genre_rating(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return genre_rating(c.ratings, c.movie_genres)


def run_genre_rating_bag(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return genre_rating_bag(c.ratings, c.movie_genres)


def run_summary_length_by_period(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return summary_length_by_period(c.movies, c.movie_genres)


def run_summary_length_by_period_bag(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return summary_length_by_period_bag(c.movies, c.movie_genres)


def run_genre_top_rater(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return genre_top_rater(c.ratings, c.movies, c.movie_genres)


def run_genre_top_rater_bag(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return genre_top_rater_bag(c.ratings, c.movies, c.movie_genres)


def run_genre_year_rating(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return genre_year_rating(c.ratings, c.movies, c.movie_genres)


def run_genre_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return genre_rating_distribution(c.ratings, c.movie_genres)


def run_genre_year_rollup(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return genre_year_rollup(c.ratings, c.movie_genres)


def run_genre_yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return genre_yearly_trend(c.ratings, c.movie_genres)


def run_distinct_raters_per_genre(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return distinct_raters_per_genre(c.ratings, c.movie_genres)


def run_user_favorite_genre(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return user_favorite_genre(c.ratings, c.movie_genres)


def run_user_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return user_genre_affinity(c.ratings, c.movie_genres)


def run_top_rated_movies_per_genre(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return top_rated_movies_per_genre(c.ratings, c.movies, c.movie_genres)


def run_distinct_genre_pairs(spark: SparkSession, root: str) -> DataFrame:
    return distinct_genre_pairs(catalog(spark, root).movie_genres)


def run_movie_genre_lists(spark: SparkSession, root: str) -> DataFrame:
    return movie_genre_lists(catalog(spark, root).movie_genres)


def run_genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return genre_cooccurrence(catalog(spark, root).movie_genres)


def run_genre_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    return genre_spelling_variants(catalog(spark, root).movie_genres)


def run_summary_length_by_genre(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return summary_length_by_genre(c.movies, c.movie_genres)
