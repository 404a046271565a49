"""Weekly sales reporting on Spark.

The package turns a raw sales fact plus calendar, product and store
dimensions into weekly reports: typed and validated sales, weekly totals
per product group, channel and year, zero-filled week grids, wide pivots,
and one JSON document per series.  Every step is a DataFrame function made
of built-in Spark expressions, so Catalyst plans the whole job and nothing
passes through the Spark driver.

Modules:

* ``sources``   -- declared schemas, Parquet/CSV readers, JSON writers.
* ``functions`` -- column expressions: measure parsing, keys, week labels.
* ``operators`` -- DataFrame transforms: calendar, enrichment, weekly
  series, documents, data quality, analytics, estimates and forecasts.
* ``plans``     -- whole jobs: the weekly extract, ingest with quarantine,
  incremental upserts.
* ``streaming`` -- Structured Streaming versions of ingest, totals and
  documents.
* ``reports``   -- one function per named report, taking ``(spark, folder)``.

``python -m salesweek extract ...`` runs the whole extract from the command line.
"""

__version__ = "0.1.0"
