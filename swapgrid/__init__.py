"""Battery-swap network analytics on Spark.

Every report is a lazy DataFrame-to-DataFrame operator built from Spark SQL
expressions, aggregates, joins and windows, so the same call runs on a laptop
sample or a cluster.  Layout:

* ``sources``   -- declared schemas, table readers, CSV reading, sinks
* ``functions`` -- reusable column expressions (outcomes, rates, bands, dates)
* ``operators`` -- the analytical operators, one module per subject
* ``plans``     -- jobs of ``(spark, source_dir)`` that read the tables, run
  operators and write report tables
* ``streaming`` -- Structured Streaming versions of the swap-event counters
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
