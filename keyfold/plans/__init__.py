"""Named jobs.  Each function takes ``(spark, data_dir)`` and returns a DataFrame
computed from the tables in ``data_dir``."""
