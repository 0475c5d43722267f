"""Jobs over a folder of tables, one function per named query.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
documented defaults, reads the tables it needs from ``tables_dir`` and
returns a DataFrame. Jobs that keep state (landed files, models, tracking
records, stream checkpoints) write it under ``spark.checkpoint.dir`` in a
folder keyed by their inputs and parameters.

Some jobs carry a DuckDB statement (``*_SQL``) that states the same result
over the same tables; the tests compare the two.
"""
