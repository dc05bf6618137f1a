"""migrawatch: fleet-wide auditing and dry-running of database migrations on Spark.

The library treats the files, run logs, checker reports, commit graphs and
business tables of many repositories as DataFrames. Sub-packages:

* ``sources``   -- explicit schemas, table readers, raw-format parsers and sinks
* ``functions`` -- column-level helpers (paths, text cleaning, scrubbing, hashing)
* ``operators`` -- DataFrame-in, DataFrame-out building blocks
* ``plans``     -- whole jobs that read a folder of tables and compose operators
* ``streaming`` -- Structured Streaming versions of the event-driven jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
