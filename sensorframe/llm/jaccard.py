"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under several global token orderings.

Texts are lowercased (A-Z only) and split on ASCII whitespace. Each document is represented by its set of shingles of
``width`` words; a shorter document forms a single shingle. Two documents match if their Jaccard similarity is at least
``min_percent`` percent. Null or wordless texts have an empty set and never match, nor do rows with a null ``doc_id``.
Rows that share an id are treated as one document with the matches of all its texts. Empty input gives empty output.

Identical sets are deduplicated before the join and partitioned into blocks of bounded size (``shingle_sets``). Two
blocks are compared only if their rarest-first prefixes share a token, and only the sets with that token are shuffled.
The task intersects the filters of all orderings and verifies the candidates (``prefix_filter``), so candidate pairs
are never materialized as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.components import connected_components
from sensorframe.llm.frames import checkpoint_and_release
from sensorframe.llm.prefix_filter import SetIndex, merge_classes
from sensorframe.llm.shingle_sets import ShingleSets, prepare_sets
from sensorframe.operators.skew import lookup_join, with_group_totals

WIDTH, MIN_PERCENT = 5, 80

# If this many sets in a block share a prefix token, they likely belong to a large group of near-duplicates.
LARGE_GROUP_THRESHOLD = 8

SET_COLUMNS = ("set_id", "doc_id", "n_shingles", "tokens", "marks", "block")


def cluster_documents(
    docs_df: DataFrame, width: int = WIDTH, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its connected component)."""
    shingle_sets = prepare_sets(docs_df, width, min_percent)
    clustered_df = shingle_sets.sizes.join(
        _find_components(shingle_sets, min_percent), "doc_id", "left"
    )
    return clustered_df.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs_df: DataFrame, width: int = WIDTH, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the rows with the lowest ``doc_id`` in each connected component, preserving all columns."""
    components_df = _find_components(
        prepare_sets(docs_df, width, min_percent), min_percent
    )
    duplicate_ids_df = components_df.where("doc_id != component_id").select("doc_id")
    return lookup_join(docs_df, duplicate_ids_df, ["doc_id"], "left_anti").select(
        *(f"`{name}`" for name in docs_df.columns)
    )


def similar_pairs(
    docs_df: DataFrame, width: int = WIDTH, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return matching pairs as ``doc_id``, a greater ``other_id`` and ``jaccard``, without expanding identical sets.

    Each distinct set is represented by its lowest id, which is paired with the set's other ids at similarity 1.
    """
    shingle_sets = prepare_sets(docs_df, width, min_percent)
    sets_df = shingle_sets.sets.select(*SET_COLUMNS, F.col("set_id").alias("class_id"))
    within_block_df = sets_df.withColumns(
        {"low": F.col("block"), "high": F.col("block")}
    )

    def find_tile_pairs(block_pair: tuple, table: pa.Table) -> pa.Table:
        index = SetIndex(table, min_percent)
        doc_ids = table["doc_id"].to_numpy()
        order_keys = (
            doc_ids if block_pair[0] == block_pair[1] else table["block"].to_numpy()
        )
        matches, similarities = zip(
            *(
                index.partners(row, order_keys > key)
                for row, key in enumerate(order_keys)
            )
        )
        id_pairs = np.sort(
            [
                np.repeat(doc_ids, [len(rows) for rows in matches]),
                doc_ids[np.concatenate(matches)],
            ],
            axis=0,
        )
        return pa.table(
            {
                "doc_id": id_pairs[0],
                "other_id": id_pairs[1],
                "jaccard": np.concatenate(similarities),
            }
        )

    tiles = within_block_df.unionByName(_replicate_to_block_pairs(sets_df)).groupBy(
        "low", "high"
    )
    pairs_df = tiles.applyInArrow(
        find_tile_pairs, "doc_id bigint, other_id bigint, jaccard double"
    ).where("doc_id != other_id")
    return pairs_df.union(
        shingle_sets.copies.select("first_id", "doc_id", F.lit(1.0)).distinct()
    )


def _find_components(shingle_sets: ShingleSets, min_percent: int) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for documents with at least one match.

    Only sets not already known to be connected are compared, first within blocks and then across blocks.
    """

    def merge_within_block(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_unusual", "ascending"), ("set_id", "ascending")])
        row_indices = np.arange(len(table))
        class_ids = table["doc_id"].take(
            merge_classes(table, row_indices, row_indices, min_percent)
        )
        return table.select([*SET_COLUMNS, "is_guest"]).append_column(
            "class_id", class_ids
        )

    def merge_across_blocks(table: pa.Table) -> pa.Table:
        class_ids = table["class_id"].to_numpy()
        merged_ids = merge_classes(
            table, class_ids, table["block"].to_numpy(), min_percent
        )
        edges = np.unique(
            np.stack([class_ids, merged_ids])[:, class_ids != merged_ids], axis=1
        )
        return pa.table({"a": edges[0], "b": edges[1]})

    sets_df = _replicate_representatives(shingle_sets.sets)
    schema = sets_df.select(
        *SET_COLUMNS, "is_guest", F.col("doc_id").alias("class_id")
    ).schema
    labeled_df = checkpoint_and_release(
        sets_df.groupBy("block").applyInArrow(merge_within_block, schema)
    )
    tiles = _replicate_to_block_pairs(labeled_df.where("NOT is_guest")).groupBy(
        "low", "high"
    )
    cross_block_edges_df = tiles.applyInArrow(merge_across_blocks, "a bigint, b bigint")
    edges_df = cross_block_edges_df.union(
        labeled_df.select("doc_id", "class_id")
    ).union(shingle_sets.copies)
    return connected_components(edges_df).toDF("doc_id", "component_id")


def _build_prefix_postings(sets_df: DataFrame) -> DataFrame:
    """Explode each set into one row per ``token`` in its prefix under the first ordering."""
    prefix = F.filter("tokens", lambda _, i: F.col("marks")[i] % 2 == 1)
    return sets_df.withColumn("token", F.explode(prefix)).drop("tokens", "marks")


def _replicate_representatives(sets_df: DataFrame) -> DataFrame:
    """Replicate each large group's most representative set to every block that holds many of the group's sets.

    Its near-duplicates then get the same class without cross-block comparisons, making the cost linear rather than
    quadratic in group size. This is only an optimization: sets left unmerged are still compared across blocks.
    """
    block_representative = F.min(F.struct("n_unusual", "set_id")).alias("typical")
    token_stats_df = (
        _build_prefix_postings(sets_df)
        .groupBy("token", "block")
        .agg(F.count("*").alias("n"), F.min("home").alias("home"), block_representative)
    )
    group_representative = F.min("typical").alias("best")
    large_groups_df = with_group_totals(
        token_stats_df.where(F.col("n") >= LARGE_GROUP_THRESHOLD),
        ["token"],
        group_representative,
        spread_by=["block"],
    )
    assignments_df = (
        large_groups_df.groupBy("block", "home")
        .agg(F.min("best")["set_id"].alias("set_id"))
        .drop("home")
    )
    replicas_df = assignments_df.join(sets_df.drop("block"), "set_id").withColumn(
        "is_guest", F.lit(True)
    )
    return sets_df.withColumn("is_guest", F.lit(False)).unionByName(replicas_df)


def _replicate_to_block_pairs(sets_df: DataFrame) -> DataFrame:
    """Replicate each set to the block pairs (``low``, ``high``) in which it may match a set from another class.

    A posting list holds the sets in one block that share a prefix token. Lists that fall entirely in the token's main
    class need not be compared with each other, so they are filtered out of one side of the join.
    """
    only_class = F.when(
        F.min("class_id") == F.max("class_id"), F.min("class_id")
    ).alias("only_class")
    postings_df = (
        _build_prefix_postings(sets_df)
        .groupBy("token", "block")
        .agg(F.collect_list("set_id").alias("members"), only_class)
    )
    main_class = F.max_by(
        "only_class",
        F.struct(F.isnotnull("only_class"), F.size("members"), "only_class"),
    )
    token_aggs = F.count("*").alias("n_blocks"), main_class.alias("main_class")
    postings_df = checkpoint_and_release(
        with_group_totals(
            postings_df, ["token"], *token_aggs, spread_by=["block"]
        ).where("n_blocks > 1")
    )
    non_main_class_df = postings_df.where("(only_class = main_class) IS NOT TRUE")
    posting_pairs_df = postings_df.join(
        non_main_class_df.selectExpr("token", "block AS other", "members AS others"),
        "token",
    )
    assignments_df = (
        posting_pairs_df.where(
            "block < other OR (block > other AND only_class = main_class)"
        )
        .groupBy(
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
        .agg(
            F.collect_set(F.sort_array(F.concat("members", "others"))).alias("members")
        )
        .select(
            "low",
            "high",
            F.explode(F.array_distinct(F.flatten("members"))).alias("set_id"),
        )
    )
    return sets_df.join(assignments_df, "set_id")
