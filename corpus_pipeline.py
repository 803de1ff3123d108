"""Convert raw documents to token ids: filter by quality, deduplicate lines and documents, mix sources, and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and processes the full
output of the previous stage. All but the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import storage
from sensorframe.errors import SettingsError
from sensorframe.llm import bpe, jaccard, line_dedup
from sensorframe.llm.queries import (
    QUALITY_THRESHOLD,
    standard_mix,
    standard_ranker,
    standard_vocabulary,
)
from sensorframe.llm.tables import read_corpus_table, read_documents
from sensorframe.llm.words import word_count
from sensorframe.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranker trained on the ``labels`` table. Null text is scored as empty."""
    ranker = standard_ranker(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _restore_columns(
        ranker.with_score(_alias_extra_columns(docs), QUALITY_THRESHOLD).where("kept"),
        docs,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified text. Documents that were already null or blank are retained.
    """
    deduped_df = line_dedup.remove_repeated_lines(_alias_extra_columns(docs))
    is_modified = F.col("n_removed_lines") > 0
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
    return _restore_columns(
        deduped_df.where(~is_modified | F.col("text").rlike(r"\S")), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest id in each group.

    Documents with no words are always retained.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard source mix. Each appears zero or more times under its original id."""
    return _restore_columns(
        standard_mix(docs, word_count("text")).select(_alias_extra_columns(docs)), docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, token count, and digests of the ids and the decoded text."""
    return bpe.encode_with_digests(docs, standard_vocabulary())


STAGES = [
    ("filter_quality", filter_quality),
    ("remove_repeated_lines", remove_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet under ``output_dir`` (by default a new path in the cluster's shared
    directory) and read back for the next stage. Reuse the directory to resume an interrupted run: completed stages
    are skipped. Raises ``SettingsError`` if the directory was initialized with a different input.
    """
    folder = output_dir or storage.generate_temp_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    _register_input_source(spark, folder, storage.qualify_path(spark, sf_dir))
    for name, stage in STAGES:
        if not storage.exists(spark, f"{folder}/{name}"):
            storage.write_atomic(stage(spark, docs, sf_dir), f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and show the output row and token counts."""
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into token ids for training."
    )
    parser.add_argument(
        "--input", required=True, help="folder with the tables documents and labels"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the result of every stage; reuse it to resume",
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.input, arguments.output).agg(
        F.count("*"), F.sum("n_tokens")
    ).show()


def _register_input_source(spark: SparkSession, folder: str, source: str) -> None:
    """Record or verify the input path for ``folder``, so a restart cannot reuse another corpus's stage outputs."""
    input_metadata = storage.read_json(spark, f"{folder}/input.json")
    if input_metadata is None:
        storage.write_note(spark, f"{folder}/input.json", {"input": source})
    elif input_metadata["input"] != source:
        raise SettingsError(
            f"{folder} holds the stages of {input_metadata['input']}, not of {source}"
        )


def _column_aliases(docs: DataFrame) -> list[str]:
    core_columns = ("doc_id", "text", "source", "n_chars")
    return [
        name if name in core_columns else f"extra_{index}"
        for index, name in enumerate(docs.columns)
    ]


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Alias the extra columns of ``docs`` so that operator output columns cannot overwrite them."""
    return docs.toDF(*_column_aliases(docs))


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(*_column_aliases(docs)).toDF(*docs.columns)


if __name__ == "__main__":
    main()
