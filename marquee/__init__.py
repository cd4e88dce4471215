"""marquee: Spark-native analytics for a movie catalogue, its genres and user ratings.

Every public function takes DataFrames (or a SparkSession and a folder of
tables) and returns a lazy DataFrame.  No table is collected to the driver (only
model parameters and small bounded metadata such as file lists), and no session
setting is changed except that a local session without ``spark.checkpoint.dir``
gets a temporary one.  Sub-packages:

* ``sources``   -- table loading, CSV/Parquet scans, delivery-line parsing, sinks
* ``functions`` -- column expressions (years, profit, word counts, UTC calendar)
* ``operators`` -- reusable relational building blocks (arg-max picks, salted top-k,
  hot-key-aware ordered scans, chunked record assembly, join strategies)
* ``plans``     -- the analytic jobs, each as ``job(frames...)`` plus ``run_job(spark, root)``
* ``streaming`` -- Structured Streaming versions of the rating jobs
"""

__version__ = "0.1.0"
