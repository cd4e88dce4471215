"""Declared schemas of the catalogue tables, so no job depends on inference."""

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("duration", T.StringType()),
    T.StructField("cost", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
])

MOVIE_GENRES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("genre", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

LANDING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

RATING_ARRIVALS = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    *RATINGS.fields,
])

TABLES = {
    "movies": MOVIES,
    "movie_genres": MOVIE_GENRES,
    "ratings": RATINGS,
    "genre_sample": MOVIE_GENRES,
    "landing_lines": LANDING_LINES,
    "rating_arrivals": RATING_ARRIVALS,
}

JOINED_RATING_COLUMNS = ["movie_id", "genre", "user_id", "rating", "rated_at"]
