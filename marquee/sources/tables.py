"""Load the catalogue tables from a folder of Parquet tables.

A table named ``t`` lives at ``<root>/t.parquet`` (a file or a folder of part
files).  Columns are selected in their declared order so that every later
projection prunes the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table and cast it to its declared schema."""
    schema = schemas.TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_table_with_position(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with two extra columns naming each row's place in storage:
    ``_file`` (the file name) and ``_row`` (the row's index inside that file).
    Unlike an id assigned during the scan, these do not depend on how the files
    are split into tasks."""
    schema = schemas.TABLES[name]
    df = spark.read.parquet(table_path(root, name))
    file_name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                     file_name.alias("_file"), F.col("_metadata.row_index").alias("_row"))


@dataclass
class Catalog:
    """Lazy handles on the tables under one root folder."""

    spark: SparkSession
    root: str

    @property
    def movies(self) -> DataFrame:
        return load_table(self.spark, self.root, "movies")

    @property
    def movie_genres(self) -> DataFrame:
        return load_table(self.spark, self.root, "movie_genres")

    @property
    def ratings(self) -> DataFrame:
        return load_table(self.spark, self.root, "ratings")

    @property
    def genre_sample(self) -> DataFrame:
        return load_table(self.spark, self.root, "genre_sample")

    @property
    def landing_lines(self) -> DataFrame:
        return load_table(self.spark, self.root, "landing_lines")

    @property
    def rating_arrivals(self) -> DataFrame:
        return load_table(self.spark, self.root, "rating_arrivals")


def catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)
