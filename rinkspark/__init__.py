"""rinkspark: a hockey-analytics warehouse and study toolkit built on Spark.

The package turns landed schedule documents, shot feed rows, player game logs,
rosters, injury-report pages and outside injury lists into a raw, clean and
mart warehouse, and computes team and player metrics, absence episodes,
recovery studies and shot-quality models as Spark DataFrame jobs.

Layout:

* ``sources``    readers and parsers for the landed inputs
* ``functions``  column-level helpers (rates, seasons, text normalisation)
* ``operators``  reusable DataFrame operators (ordered first/last, islands,
                 rolling windows, bootstrap, regression summaries)
* ``warehouse``  layered Parquet storage with staged, restartable writes
* ``plans``      the hockey jobs, one function per published result
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``jobs``       entry points taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
