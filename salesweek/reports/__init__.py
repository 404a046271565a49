"""Named reports: each is a function of ``(spark, folder)`` returning a DataFrame.

``folder`` holds the four inputs as ``sales_txn.parquet``,
``retail_calendar.parquet``, ``product_dim.parquet`` and
``store_dim.parquet``.  Reports that write files put them below the
session's shared folder (``spark.checkpoint.dir``).
"""
