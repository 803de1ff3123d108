"""Each corpus operator as a job from one Parquet table to a new table or a saved model."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sensorframe import storage
from sensorframe.errors import SettingsError
from sensorframe.llm import (
    approximate_search,
    bpe,
    exact_search,
    jaccard,
    language,
    line_dedup,
    mixing,
    pii,
    quality,
    saved_models,
    sharding,
)
from sensorframe.llm.pii_examples import generate_synthetic_examples
from sensorframe.llm.words import word_count
from sensorframe.session import build_session

TOKEN_BYTES = 4

# A job returns the table to write, or None if it has written its output itself.
Job = Callable[[SparkSession, DataFrame, Namespace], DataFrame | None]


def fit_quality(spark: SparkSession, docs: DataFrame, options: Namespace) -> None:
    """Save a quality ranker learned from documents and their labels."""
    ranker = quality.fit_to_labels(
        docs, spark.read.parquet(options.labels), seed=options.seed
    )
    saved_models.save_ranker(spark, ranker, options.output)


def filter_quality(
    spark: SparkSession, docs: DataFrame, options: Namespace
) -> DataFrame:
    """Keep the documents that a saved ranker passes, with their score."""
    ranker = saved_models.load_ranker(spark, options.model)
    if options.reject_share is not None:
        ranker = ranker.rejecting(docs, options.reject_share)
    return ranker.with_score(docs).where("kept").drop("merit", "kept")


def fit_languages(spark: SparkSession, docs: DataFrame, options: Namespace) -> None:
    """Save a dictionary for each language in the column lang."""
    saved_models.save_dictionaries(
        spark, language.build_dictionaries(docs, seed=options.seed), options.output
    )


def identify_languages(
    spark: SparkSession, docs: DataFrame, options: Namespace
) -> DataFrame:
    """Add each document's language by saved dictionaries."""
    dictionaries = saved_models.load_dictionaries(spark, options.model)
    return language.identify_languages(
        docs, dictionaries, min_margin=options.min_margin
    )


def fit_spans(spark: SparkSession, labelled: DataFrame, options: Namespace) -> None:
    """Save a model of personal data learned from texts with their true spans."""
    model = pii.fit_span_model(labelled, min_precision=options.min_precision)
    saved_models.save_span_model(spark, model, options.output)


def redact(spark: SparkSession, docs: DataFrame, options: Namespace) -> DataFrame:
    """Replace personal data with marks such as <EMAIL>."""
    if options.model is None:
        return pii.redact(docs, pii.fit_span_model(generate_synthetic_examples(spark)))
    return pii.redact(docs, saved_models.load_span_model(spark, options.model))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, options: Namespace
) -> DataFrame:
    """Delete later copies of repeated runs of lines."""
    return line_dedup.remove_repeated_lines(
        docs, min_lines=options.min_lines, min_chars=options.min_chars
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, options: Namespace
) -> DataFrame:
    """Keep the smallest id of each group of similar documents."""
    return jaccard.drop_near_duplicates(docs, options.width, options.min_percent)


def mix(spark: SparkSession, docs: DataFrame, options: Namespace) -> DataFrame:
    """Take documents, some more than once, until the sources' words match their weights."""
    is_list = isinstance(docs.schema[options.sources].dataType, ArrayType)
    sources = F.col(options.sources) if is_list else F.array(options.sources)
    limits = {"budget_share": options.budget_share, "max_epochs": options.max_epochs}
    plan = mixing.plan_mix(
        docs,
        sources,
        word_count("text"),
        dict(options.weights),
        **limits,
        seed=options.seed,
    )
    return plan.select(docs)


def encode(spark: SparkSession, docs: DataFrame, options: Namespace) -> DataFrame:
    """Turn texts into token ids."""
    return bpe.encode_texts(docs, bpe.Vocabulary(options.vocabulary))


def shard(spark: SparkSession, rows: DataFrame, options: Namespace) -> None:
    """Write contiguous shards of equal bytes: those of token_ids if the table has them, else those of text."""
    size = (
        TOKEN_BYTES * F.size("token_ids").cast("bigint")
        if "token_ids" in rows.columns
        else F.octet_length("text")
    )
    sharding.write_shards(
        sharding.assign_shards(rows, options.shards, size, options.order_by),
        options.output,
    )


def index(spark: SparkSession, vectors: DataFrame, options: Namespace) -> None:
    """Save an index of one-bit codes for a table of vectors."""
    built = approximate_search.build_index(
        vectors, n_bits=options.bits, seed=options.seed
    )
    saved_models.save_index(spark, built, options.output)


def search(spark: SparkSession, queries: DataFrame, options: Namespace) -> DataFrame:
    """Find each query's nearest vectors by cosine in a saved index."""
    return saved_models.load_index(spark, options.index).search(queries, options.k)


def search_exactly(
    spark: SparkSession, queries: DataFrame, options: Namespace
) -> DataFrame:
    """Find each query's highest inner products in a table of vectors."""
    return exact_search.top_inner_products(
        queries, spark.read.parquet(options.data), options.k, scale=options.scale
    )


def build_parser() -> argparse.ArgumentParser:
    """A command for each job, under the job's name with dashes."""
    parser = argparse.ArgumentParser(
        prog="python -m sensorframe.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Job, *, seeded: bool = False) -> Callable[..., argparse.Action]:
        own = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        own.set_defaults(job=job)
        own.add_argument("--input", required=True, help="Parquet table")
        own.add_argument(
            "--output", required=True, help="folder that does not exist yet"
        )
        if seeded:
            own.add_argument("--seed", type=int, default=0)
        return own.add_argument

    option = command(fit_quality, seeded=True)
    option(
        "--labels", required=True, help="Parquet table of doc_id and quality, 0 or 1"
    )
    option = command(filter_quality)
    option("--model", required=True, help="output of fit-quality")
    option(
        "--reject-share",
        type=float,
        help="reject this worst share of the input, whatever the saved threshold",
    )
    command(fit_languages, seeded=True)
    option = command(identify_languages)
    option("--model", required=True, help="output of fit-languages")
    option(
        "--min-margin",
        type=float,
        default=language.MIN_MARGIN,
        help="least lead over the runner-up",
    )
    option = command(fit_spans)
    option(
        "--min-precision",
        type=float,
        default=pii.MIN_PRECISION,
        help="that held-out spans must reach",
    )
    option = command(redact)
    option(
        "--model",
        help="output of fit-spans; without it, a model is learned from made-up sentences",
    )
    option = command(drop_repeated_lines)
    option(
        "--min-lines",
        type=int,
        default=line_dedup.MIN_LINES,
        help="fewest lines of a run",
    )
    option(
        "--min-chars",
        type=int,
        default=line_dedup.MIN_CHARS,
        help="fewest characters of a run",
    )
    option = command(drop_near_duplicates)
    option("--width", type=int, default=jaccard.WIDTH, help="words in a shingle")
    option(
        "--min-percent",
        type=int,
        default=jaccard.MIN_PERCENT,
        help="least Jaccard similarity of a link",
    )
    option = command(mix, seeded=True)
    option("--weights", required=True, nargs="+", type=_weight, metavar="SOURCE=WEIGHT")
    option(
        "--sources",
        default="source",
        help="column with a document's source, or an array of them",
    )
    option(
        "--budget-share",
        type=float,
        default=1.0,
        help="size of the mix as a multiple of the input's",
    )
    option("--max-epochs", type=float, default=2, help="most passes over a document")
    option = command(encode)
    option("--vocabulary", required=True, help="tokenizer.json with a BPE model")
    option = command(shard)
    option("--shards", required=True, type=int)
    option("--order-by", nargs="+", default=["doc_id"], metavar="COLUMN")
    option = command(index, seeded=True)
    option(
        "--bits", type=int, default=approximate_search.N_BITS, help="length of a code"
    )
    option = command(search)
    option("--index", required=True, help="output of index")
    option("-k", required=True, type=int, help="results per query")
    option = command(search_exactly)
    option("--data", required=True, help="Parquet table of the vectors to search")
    option("-k", required=True, type=int, help="results per query")
    option(
        "--scale",
        required=True,
        type=float,
        help="each component x becomes floor(scale * x)",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job. An output that exists is refused before any work is done."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(options.job.__name__)
    if storage.exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    try:
        result = options.job(spark, spark.read.parquet(options.input), options)
    except SettingsError as error:
        parser.error(str(error))
    if result is not None:
        storage.write_atomic(result, options.output)


def _weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)
