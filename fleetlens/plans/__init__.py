"""The named queries.  Each takes ``(spark, tables_path, **parameters)``."""
