"""A store of arriving ratings whose many small files are merged while others read it.

``incoming/batch=<n>/day=<d>`` holds what each batch brought, ``merged/run=<id>/day=<d>`` the
merged files.  A row of ``versions`` says that a day's rows up to a batch are now read from a
run.  Readers look only there, so they find a day's old files or its new ones, never both or
neither.  Replaced files stay, as a reader may still be busy with them; they can be removed
once no job that began before the merge is running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import utc_date
from marquee.schemas import RATING_ARRIVALS
from marquee.session import path_exists, run_dir, stored
from marquee.sources.tables import catalog

TARGET_BYTES = 128 * 1024 * 1024
_VERSIONS = "day date, run string, upto long, number long"


def store_batches(arrivals: DataFrame, store: str) -> None:
    """Store each ``batch_no`` that ``store`` lacks, with files of its own for each UTC day of
    ``arrived_at``.  A batch that was being written when the job stopped is written anew."""
    for row in arrivals.select("batch_no").distinct().orderBy("batch_no").collect():
        folder = f"{store}/incoming/batch={row['batch_no']}"
        if not path_exists(arrivals.sparkSession, f"{folder}/_SUCCESS"):
            (arrivals.where(F.col("batch_no") == row["batch_no"]).withColumn("day", utc_date("arrived_at"))
             .write.mode("overwrite").partitionBy("day").parquet(folder))


def _versions(spark: SparkSession, store: str) -> DataFrame:
    """The latest merge of each day."""
    path = f"{store}/versions"
    rows = spark.read.schema(_VERSIONS).json(path) if path_exists(spark, path) else spark.createDataFrame([], _VERSIONS)
    return rows.groupBy("day").agg(F.max_by(F.struct("run", "upto", "number"), "number").alias("now")).select("day", "now.*")


def _current(spark: SparkSession, store: str) -> DataFrame:
    """All current rows with their ``day``, the ``batch`` up to which their file goes, and the file's
    ``path`` and ``size``."""
    versions = _versions(spark, store)  # listed before the files, so that all files it names are there
    columns = [*RATING_ARRIVALS.names, "day", "batch", F.col("_metadata.file_path").alias("path"),
               F.col("_metadata.file_size").alias("size")]

    def files(name: str, *keys: T.StructField) -> DataFrame:
        schema = T.StructType([*RATING_ARRIVALS.fields, *keys, T.StructField("day", T.DateType())])
        return spark.read.schema(schema).parquet(f"{store}/{name}")

    incoming = files("incoming", T.StructField("batch", T.LongType())).select(*columns)
    fresh = incoming.join(versions.select("day", "upto"), "day", "left").where(
        F.col("upto").isNull() | (F.col("batch") > F.col("upto"))).drop("upto")
    if not path_exists(spark, f"{store}/merged"):
        return fresh
    merged = files("merged", T.StructField("run", T.StringType())).withColumn("batch", F.lit(None).cast("long"))
    named = versions.select("day", "run", "upto")
    return fresh.unionByName(merged.select(*columns, "run").join(named, ["day", "run"])
                             .withColumn("batch", F.col("upto")).drop("run", "upto"))


def read_arrivals(spark: SparkSession, store: str) -> DataFrame:
    """The rows in ``store``, as they arrived."""
    return _current(spark, store).select(*RATING_ARRIVALS.names)


def _files_per_day(spark: SparkSession, store: str) -> DataFrame:
    files = _current(spark, store).groupBy("day", "path").agg(
        F.max("size").alias("size"), F.count("*").alias("n_rows"), F.max("batch").alias("batch"))
    return stored(files.groupBy("day").agg(F.count("*").alias("n_files"), F.sum("size").alias("bytes"),
                                           F.sum("n_rows").alias("n_rows"), F.max("batch").alias("upto")), "day_files")


def _publish(merged: DataFrame, store: str) -> None:
    merged.coalesce(1).write.mode("append").json(f"{store}/versions")


def merge_small_files(spark: SparkSession, store: str, target_bytes: int = TARGET_BYTES) -> bool:
    """Rewrite the days with more files than needed: more than one where one of ``target_bytes``
    holds them, otherwise more than twice as many as hold them.  Returns whether there were any."""
    needed = F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1))
    days = stored(_files_per_day(spark, store).withColumn("parts", needed)
                  .where(F.col("day").isNotNull() & (F.col("n_files") > F.when(F.col("parts") == 1, 1).otherwise(2 * F.col("parts")))),
                  "days_to_merge")
    if days.isEmpty():
        return False
    run = uuid.uuid4().hex
    # Only what was there when the days were chosen: later batches stay files of their own.
    rows = _current(spark, store).join(days.select("day", "parts", "upto"), "day").where(F.col("batch") <= F.col("upto"))
    (rows.withColumn("part", F.pmod(F.xxhash64("arrival_id"), F.col("parts"))).repartition("day", "part")
     .select(*RATING_ARRIVALS.names, "day", "part")
     .write.partitionBy("day", "part").parquet(f"{store}/merged/run={run}"))
    last = _versions(spark, store).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    _publish(days.select("day", F.lit(run).alias("run"), "upto", F.lit(last + 1).alias("number")), store)
    return True


def compact_arrival_files(arrivals: DataFrame, store: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Store all batches of ``arrivals``, merge each day's files, and report per ``day`` its files
    before and after, and its rows as read back.

    Merged files are smaller than the many they replace, so a day may need fewer than was
    thought; merging goes on until no day has too many, each time with fewer files."""
    spark = arrivals.sparkSession
    store_batches(arrivals, store)
    if not path_exists(spark, f"{store}/incoming"):
        return spark.createDataFrame([], "day date, n_files_before long, n_files_after long, n_rows long")
    before = _files_per_day(spark, store).select("day", F.col("n_files").alias("n_files_before"))
    while merge_small_files(spark, store, target_bytes):
        pass
    after = _files_per_day(spark, store).select(F.col("day").alias("_day"), F.col("n_files").alias("n_files_after"), "n_rows")
    return before.join(after, F.col("day").eqNullSafe(F.col("_day"))).drop("_day")


def run_compact_arrival_files(spark: SparkSession, root: str) -> DataFrame:
    return compact_arrival_files(catalog(spark, root).rating_arrivals, run_dir(spark, "compact_arrival_files"))
