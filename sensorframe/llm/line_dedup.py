"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

A repeated run cannot contain a unique line, so only the spans between unique lines are indexed. Identical spans are
indexed once, which keeps boilerplate and large duplicate groups out of the array. Lines are shuffled as 128-bit
hashes; the full text is shuffled only in the final join.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sensorframe.llm.frames import unused_column_name, checkpoint_and_release
from sensorframe.llm.suffix_array import longest_previous_factors

MIN_LINES, MIN_CHARS = 1, 1

# The "edition" column is a text hash that distinguishes different texts with the same id.
DOCUMENT_KEY = ("doc_id", "edition")
POSITION_KEY = (*DOCUMENT_KEY, "start")
EDIT_SCHEMA = (
    "text string, removed_runs array<struct<start: int, end: int>>, n_removed_lines int"
)


def remove_repeated_lines(
    docs_df: DataFrame, *, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove from ``text`` each run of lines that also starts earlier in the corpus, ordered by ``doc_id`` and line.

    Lines are split on line feeds and compared exactly. A run needs at least ``min_lines`` lines and ``min_chars``
    characters, excluding each line's leading and trailing whitespace, so the defaults remove every repeated run with a
    non-blank line. Adds or replaces ``n_removed_lines`` and ``removed_runs`` (maximal runs as 0-based, end-exclusive
    line ranges).

    No rows are dropped: a document with all lines removed gets an empty text. Rows with a null text or ``doc_id`` pass
    through unchanged and are not compared. Rows with the same id and text count as one document and get the same
    result. Different texts with the same id are separate documents, ordered by hash. Empty input gives empty output.
    """
    doc_id_col, text_hash_col, runs_col, edit_col = (
        unused_column_name(docs_df, name)
        for name in ("run_doc", "edition", "runs", "edit")
    )
    # Checkpoint the runs so Spark can split partitions skewed by heavily duplicated rows in the final join.
    runs_df = checkpoint_and_release(
        _find_repeated_runs(_find_candidate_spans(docs_df, min_lines, min_chars))
    ).toDF(doc_id_col, text_hash_col, runs_col)
    join_condition = (F.col("doc_id") == F.col(doc_id_col)) & (
        F.xxhash64("text") == F.col(text_hash_col)
    )
    edit_type = to_arrow_type(StructType.fromDDL(EDIT_SCHEMA))

    @F.arrow_udf(EDIT_SCHEMA)
    def remove_runs(texts: pa.Array, repeated_runs: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), repeated_runs.to_pylist())
        return pa.array(
            [runs and _cut(text, runs, min_lines, min_chars) for text, runs in pairs],
            edit_type,
        )

    edited_df = docs_df.join(
        runs_df.hint("shuffle_hash"), join_condition, "left"
    ).withColumn(
        edit_col,
        remove_runs(F.when(F.col(runs_col).isNotNull(), F.col("text")), runs_col),
    )
    defaults = {
        "text": F.col("text"),
        "removed_runs": F.array(),
        "n_removed_lines": F.lit(0),
    }
    output_cols = {
        name: F.coalesce(F.col(edit_col)[name], default)
        for name, default in defaults.items()
    }
    return edited_df.withColumns(output_cols).drop(
        doc_id_col, text_hash_col, runs_col, edit_col
    )


def _find_candidate_spans(
    docs_df: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the maximal spans of non-unique lines that meet the size thresholds, as arrays of line ids."""
    lines_df = checkpoint_and_release(
        docs_df.where("doc_id IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("edition"), "text")
        .select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "line_no",
            "xxhash64(line) AS high",
            "xxhash64(1, line) AS low",
            "length(line) AS size",
        )
    )
    repeated_hashes_df = lines_df.groupBy("high", "low").count().where("count > 1")
    # Checkpoint both sides of the join so Spark can split partitions skewed by frequent lines.
    line_ids_df = checkpoint_and_release(
        repeated_hashes_df.select(
            "high", "low", F.monotonically_increasing_id().alias("symbol")
        )
    )
    symbols = F.sort_array(F.collect_list("line")).getField("symbol")
    # collect_set deduplicates the lines of duplicate rows before the shuffle.
    return checkpoint_and_release(
        lines_df.join(line_ids_df, ["high", "low"])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("line_no", "symbol", "size"))).alias(
                "lines"
            )
        )
        .select(*DOCUMENT_KEY, F.posexplode("lines").alias("n_before", "line"))
        .groupBy(*DOCUMENT_KEY, F.expr("line.line_no - n_before").alias("stretch"))
        .agg(
            F.min("line.line_no").alias("start"),
            symbols.alias("symbols"),
            F.sum("line.size").alias("size"),
        )
        .where((F.size("symbols") >= min_lines) & (F.col("size") >= min_chars))
        .select(*POSITION_KEY, "symbols")
    )


def _find_repeated_runs(spans_df: DataFrame) -> DataFrame:
    """Return each document's list of maximal runs that also start earlier in the corpus."""
    first_occurrences_df = checkpoint_and_release(
        spans_df.groupBy("symbols")
        .agg(F.min(F.struct(*POSITION_KEY)).alias("first"))
        .select("first.*", "symbols")
        .orderBy(*POSITION_KEY)
        .withColumn("seq", F.monotonically_increasing_id())
    )
    duplicate_spans_df = spans_df.join(
        first_occurrences_df, list(POSITION_KEY), "left_anti"
    ).selectExpr(*POSITION_KEY, "start + size(symbols) AS end")
    # Among repeated runs that end at the same line, only the longest is maximal.
    maximal_runs_df = (
        longest_previous_factors(first_occurrences_df.select("seq", "symbols"))
        .where("factor > 0")
        .join(first_occurrences_df.drop("symbols"), "seq")
        .groupBy("seq", *DOCUMENT_KEY, F.expr("start + offset + factor").alias("end"))
        .agg(F.min(F.col("start") + F.col("offset")).alias("start"))
        .drop("seq")
    )
    return (
        duplicate_spans_df.unionByName(maximal_runs_df)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))))
    )


def _cut(
    text: str, runs: list[dict], min_lines: int, min_chars: int
) -> tuple[str, list[dict], int]:
    lines = text.split("\n")
    cumulative_chars = [0, *accumulate(len(line.strip()) for line in lines)]
    retained_lines, removed_runs, position = [], [], 0
    for run in runs:
        start, end = run["start"], run["end"]
        if (
            end - start >= min_lines
            and cumulative_chars[end] - cumulative_chars[start] >= min_chars
        ):
            retained_lines += lines[position:start]
            removed_runs.append(run)
            position = end
    retained_lines += lines[position:]
    return "\n".join(retained_lines), removed_runs, len(lines) - len(retained_lines)
