"""Readers for the corpus tables, each stored at ``<data_dir>/<name>.parquet`` as a single file or a directory.

documents     doc_id, text, lang, source, n_chars
labels        doc_id, quality (0 or 1), for a subset of the documents
embeddings    vec_id, embedding
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorframe.session import READ_DEFAULTS, apply_default_settings
from sensorframe.sources.tables import table_path
from sensorframe.storage import get_file_size

ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    apply_default_settings(spark, READ_DEFAULTS)
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it is a single file too small for Spark to split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    file_size = get_file_size(spark, table_path(data_dir, "documents"))
    if file_size is None or file_size > ROW_GROUP_BYTES:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
