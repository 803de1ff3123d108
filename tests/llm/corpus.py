"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re

import pyarrow.parquet as pq

from sensorframe.storage import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXTS_SCHEMA = "doc_id bigint, text string"
VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def table(spark, rows, schema=TEXTS_SCHEMA, n_partitions=3):
    """Create a DataFrame from tuples, with ``n_partitions`` partitions."""
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_small_dataframe(
        spark, (dict(zip(columns, row)) for row in rows), schema
    ).repartition(n_partitions)


def load_rows(data_dir, name):
    """Read a Parquet table into a list of dicts without Spark."""
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed, n_words, syllables=("ka", "lo", "mi", "nu", "pe", "ra", "si", "to")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
