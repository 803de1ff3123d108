"""Approximate nearest neighbour search by cosine similarity, using one-bit codes (``bit_codes``) and exact reranking.

The candidate scan replicates only the codes to the query blocks. A vector is reranked if its upper bound is at least
the query's k-th highest lower bound across all blocks, so the error bounds alone determine the number of candidates.

Rows with a null id, or a vector that is null, zero or has a null or non-finite component, are dropped. Rows are
deduplicated by id, keeping the greatest vector. Other columns are ignored. If either input is empty, so is the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.arrays import lengths_to_offsets, from_lists, to_lists
from sensorframe.llm.bit_codes import (
    CODE_SCHEMA,
    Codebook,
    rescale_rows,
    normalize_rows,
)
from sensorframe.llm.frames import checkpoint_and_release, with_computed_columns
from sensorframe.llm.vectors import (
    BLOCK_VALUES,
    VectorSet,
    as_matrix,
    top_k_per_query,
    block_id,
    check_k,
    replicate_to_blocks,
    map_tiles,
)

N_BITS, N_CENTROIDS, SAMPLE_SIZE = 512, 64, 8192
# Half-width of the error bounds, in standard errors.
ERROR_BOUND_MULTIPLIER = 1.9

SHORTLIST_SCHEMA = "vec_id bigint, data_block int, lows array<float>, candidates array<bigint>, highs array<float>"
SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class BitIndex:
    """Index holding the one-bit code of every valid vector, plus the original vectors for reranking."""

    codebook: Codebook
    codes: DataFrame
    vectors: VectorSet

    def search(
        self, queries: DataFrame, k: int, *, n_errors: float = ERROR_BOUND_MULTIPLIER
    ) -> DataFrame:
        """Return up to ``k`` neighbours per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        The score is the cosine similarity of the original vectors in double precision. Ties go to the smaller
        ``vec_id``, and the row with the query's own id is excluded. Increasing ``n_errors`` reranks more candidates
        and improves recall.
        """
        check_k(k)
        query_set = VectorSet.usable(queries, nonzero=True)
        n_dims = max(query_set.n_dims, self.vectors.n_dims)
        n_blocks = self.vectors.n_blocks(n_dims, fill_cluster=True)
        shortlists = self._shortlists(query_set, n_dims, n_blocks, k, n_errors)
        bound_rank = F.row_number().over(
            Window.partitionBy("vec_id").orderBy(F.desc("floor"))
        )
        lower_bounds = shortlists.select(
            "vec_id", F.explode("lows").alias("floor")
        ).withColumn("place", bound_rank)
        candidates = F.filter(
            "candidates",
            lambda _, i: F.col("highs")[i] >= F.coalesce("floor", F.lit(-math.inf)),
        )
        requests = checkpoint_and_release(
            shortlists.join(lower_bounds.where(F.col("place") == k), "vec_id", "left")
            .select("vec_id", "data_block", candidates.alias("candidates"))
            .where(F.size("candidates") > 0)
            .join(query_set.rows, "vec_id")
        )
        # Replicate the data blocks enough times that no task gets more than one block's worth of requests.
        block_loads = requests.groupBy("data_block").agg(
            F.sum(F.size("candidates") + n_dims).alias("load")
        )
        n_replicas = math.ceil(
            (block_loads.agg(F.max("load")).first()[0] or 1) / BLOCK_VALUES
        )
        return self._rerank(requests, n_replicas, n_dims, n_blocks, k)

    def measure_recall(
        self, queries: DataFrame, k: int, *, n_errors: float = ERROR_BOUND_MULTIPLIER
    ) -> float | None:
        """Return the recall@k of ``search`` against brute force, or None if there are no true neighbours."""
        query_set = VectorSet.usable(queries, nonzero=True)
        n_dims = max(query_set.n_dims, self.vectors.n_dims)
        n_blocks = self.vectors.n_blocks(n_dims, fill_cluster=True)
        replicated = replicate_to_blocks(query_set.rows, "data_block", n_blocks)
        exact = self._rerank(
            replicated, query_set.n_blocks(n_dims), n_dims, n_blocks, k
        ).select("query_id", "vec_id")
        matched = exact.join(
            self.search(queries, k, n_errors=n_errors), ["query_id", "vec_id"], "left"
        )
        return matched.agg(F.avg(F.isnotnull("rank").cast("int"))).first()[0]

    def _shortlists(
        self, query_set: VectorSet, n_dims: int, n_blocks: int, k: int, n_errors: float
    ) -> DataFrame:
        """Return the top ``k`` lower bounds and the candidate vectors for each query and block.

        A vector is a candidate if its upper bound is at least the smallest of those lower bounds.
        """
        codebook = self.codebook

        def scan_tile(
            query_rows: pa.Table, codes: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            query_ids = query_rows["vec_id"].to_numpy()
            ids = codes["vec_id"].to_numpy()
            n_top = min(k, len(codes))
            unit_queries = normalize_rows(as_matrix(query_rows["embedding"], n_dims))
            for batch, lower_bounds, upper_bounds in codebook.bounds(
                unit_queries, codes, n_errors
            ):
                is_self_match = query_ids[batch, None] == ids
                lower_bounds[is_self_match] = -np.inf
                top_bounds = np.partition(lower_bounds, -n_top, axis=1)[:, -n_top:]
                is_candidate = (upper_bounds >= top_bounds[:, :1]) & ~is_self_match
                offsets = lengths_to_offsets(is_candidate.sum(axis=1))
                yield pa.record_batch(
                    {
                        "vec_id": query_ids[batch],
                        "data_block": query_rows["data_block"].to_numpy()[batch],
                        "lows": to_lists(
                            top_bounds.ravel(), n_top * np.arange(len(top_bounds) + 1)
                        ),
                        "candidates": to_lists(
                            ids[np.nonzero(is_candidate)[1]], offsets
                        ),
                        "highs": to_lists(upper_bounds[is_candidate], offsets),
                    }
                )

        # Duplicate vectors tie and are ranked by id, so keep only the first k, plus one to allow for a self-match.
        dup_rank = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
        codes = (
            self.codes.withColumn("copy_no", dup_rank)
            .where(F.col("copy_no") <= k + 1)
            .drop("digest", "copy_no")
        )
        replicated = replicate_to_blocks(query_set.rows, "data_block", n_blocks)
        code_blocks = codes.withColumn("data_block", block_id(n_blocks))
        return checkpoint_and_release(
            map_tiles(
                replicated,
                code_blocks,
                query_set.n_blocks(n_dims),
                scan_tile,
                SHORTLIST_SCHEMA,
            )
        )

    def _rerank(
        self,
        requests: DataFrame,
        n_query_blocks: int,
        n_dims: int,
        n_blocks: int,
        k: int,
    ) -> DataFrame:
        """Rerank each request's ``candidates`` by exact score, or its whole block if that column is absent."""

        def rerank_tile(
            query_rows: pa.Table, data_rows: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            queries, data = (
                rescale_rows(as_matrix(rows["embedding"], n_dims))
                for rows in (query_rows, data_rows)
            )
            ids = data_rows["vec_id"].to_numpy()
            norms = np.linalg.norm(data, axis=1)
            results = []
            candidate_rows = [np.arange(len(ids))] * len(queries)
            if "candidates" in query_rows.column_names:
                candidates, offsets = from_lists(query_rows["candidates"])
                candidate_rows = np.split(
                    np.searchsorted(ids, candidates), offsets[1:-1]
                )
            for query_id, query, rows in zip(
                query_rows["vec_id"].to_numpy(), queries, candidate_rows
            ):
                rows = rows[ids[rows] != query_id]
                # Sum row by row so equal vectors get equal scores at any position, which matmul does not guarantee.
                scores = (data[rows] * query).sum(axis=1) / (
                    norms[rows] * np.sqrt(np.square(query).sum())
                )
                top_k = np.argsort(-scores, kind="stable")[:k]
                results.append(
                    (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
                )
            yield pa.record_batch(
                dict(
                    zip(
                        ("query_id", "vec_id", "score"),
                        map(np.concatenate, zip(*results)),
                    )
                )
            )

        data = self.vectors.rows.withColumn("data_block", block_id(n_blocks))
        return top_k_per_query(
            map_tiles(requests, data, n_query_blocks, rerank_tile, SCORED_SCHEMA), k
        )


def build_index(
    df: DataFrame,
    *,
    n_bits: int = N_BITS,
    n_centroids: int = N_CENTROIDS,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> BitIndex:
    """Build an index that encodes each valid vector with ``n_bits`` bits, or one per dimension if that is more.

    Only the centroids are fitted, on a seeded sample of at most ``sample_size`` vectors.
    """
    vectors = VectorSet.usable(df, nonzero=True)
    n_dims = vectors.n_dims
    # Prefilter to about twice the sample size so the input to the global limit does not grow with the table.
    sample_hash = F.xxhash64(F.lit(seed), "vec_id")
    prefiltered = vectors.rows.where(
        F.pmod(sample_hash, max(1, vectors.n_rows)) < 2 * sample_size
    )
    sample = (
        prefiltered.orderBy(sample_hash)
        .limit(sample_size)
        .toArrow()
        .sort_by("vec_id")["embedding"]
    )
    codebook = Codebook.fit(
        normalize_rows(as_matrix(sample, n_dims)), n_centroids, n_bits, seed
    )

    def encode(embeddings: pa.ListArray) -> list:
        matrix = as_matrix(embeddings, n_dims)
        return [
            [xxhash.xxh3_128_digest(row) for row in matrix],
            *codebook.encode(normalize_rows(matrix)),
        ]

    codes = with_computed_columns(
        vectors.rows,
        "embedding",
        encode,
        f"digest binary, {CODE_SCHEMA}",
        keep_source=False,
    )
    return BitIndex(codebook, checkpoint_and_release(codes), vectors)
