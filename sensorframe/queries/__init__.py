"""Predefined queries over a directory of the project's tables. Each takes ``(spark, data_dir)``.

Queries use the default settings. They write only to new directories under ``spark.checkpoint.dir`` and
never modify their input. The ``*_sql`` modules provide equivalent DuckDB SQL as a reference for the tests.
"""
