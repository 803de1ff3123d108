"""Row-level helper functions. As in ``pyspark.sql.functions``, most take and return columns."""
