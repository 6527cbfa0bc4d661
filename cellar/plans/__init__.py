"""Named jobs. Each takes ``(spark, tables_dir, **parameters)`` and returns a DataFrame."""
