"""Where jobs that write tables put their output.

Jobs never invent a machine-local folder on a cluster: output goes under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting (a laptop or a test) gets a fresh temporary
folder, which is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job output")
        folder = tempfile.mkdtemp(prefix="marquee-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    return f"{shared_dir(spark)}/marquee/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def set_ages_by_name(spark: SparkSession, pattern: str) -> None:
    """Give the files that match ``pattern`` modification times a millisecond apart, in the order of their paths."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted((f.getPath() for f in fs.globStatus(p) or []), key=lambda file: file.toString())
    first = int(time.time() * 1000) - len(files)
    for place, file in enumerate(files):
        fs.setTimes(file, first + place, -1)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then start from files of a known size: the planner can broadcast small
    tables before it shuffles the other side, split skewed join keys, and repeat lost
    tasks without computing what came before."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
