"""The analytic jobs.

Each job is a function of DataFrames returning a lazy DataFrame, plus a
``run_<job>(spark, root)`` entry point that reads the tables under ``root``.
Where a job's result can be stated in SQL, the module carries that statement as
an upper-case ``*_SQL`` constant; it is written for DuckDB over views named like
the tables and is used by the test-suite as an independent check.
"""
