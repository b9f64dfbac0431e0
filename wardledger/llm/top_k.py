"""Exact top-k inner product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Candidates are hash-partitioned into shards and queries into blocks, and each task processes one (shard, block) pair.
A task builds one sorted list per dimension and scans the lists sequentially, tracking a lower and an upper bound on
each candidate's score. A query terminates once no candidate outside its top k has an upper bound that reaches the k-th
lower bound. Exact scores are then computed for the top k only, and Spark merges the per-shard results.

Vectors hold integers, so results are exact. Rows are dropped if their id, their vector or any component is null, or if
the vector's norm is too large for its scores to fit in 64 bits. Vectors with fewer dimensions are zero-padded. Ties go
to the smaller id. Duplicate candidates are ranked once per occurrence; duplicate queries are deduplicated.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.llm.texts import concat_ranges
from wardledger.storage.scratch import materialize_and_count
from wardledger.storage.shipping import ship_package

QUERY_BATCH_SIZE = 64
MAX_SQUARED_NORM = 2.0**62
FLOAT64_EXACT_LIMIT = 2.0**52


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own_id: bool = True,
    shard_rows: int = 8_192,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``shard_rows`` and ``block_rows`` set the number of candidates and queries per task; they do not affect the result.
    """
    spark = candidates.sparkSession
    ship_package(spark)
    keyed_candidates = _filter_valid_vectors(candidates, id_col, vector_col).withColumn(
        "key", F.xxhash64(F.monotonically_increasing_id())
    )
    candidates, n_candidates = materialize_and_count(keyed_candidates)
    distinct_queries = _filter_valid_vectors(queries, id_col, vector_col).distinct()
    queries, n_queries = materialize_and_count(
        distinct_queries.withColumn("key", F.xxhash64("id", "vector"))
    )
    n_shards = max(1, math.ceil(n_candidates / shard_rows))
    n_blocks = max(1, math.ceil(n_queries / block_rows))

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        bucketed_df = df.withColumn(
            bucket_col, F.pmod("key", F.lit(n_buckets)).cast("int")
        )
        return bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    query_groups = bucket_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    candidate_groups = bucket_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    schema = "query_id bigint, key bigint, vec_id bigint, score bigint"
    shard_results = query_groups.cogroup(candidate_groups).applyInArrow(search, schema)
    rank = F.row_number().over(
        Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        F.col(id_col).cast("bigint"), F.col(vector_col).cast("array<bigint>")
    ).toDF("id", "vector")
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.filter(F.col("id").isNotNull() & (squared_norm <= MAX_SQUARED_NORM))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    queries, vectors = np.split(
        _to_padded_matrix([*block["vector"].chunks, *shard["vector"].chunks]),
        [len(block)],
    )
    index_pairs = [np.zeros((0, 2), np.int64)]
    if len(queries) and len(vectors):
        sorted_lists = SortedLists(vectors)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            eligible = (query_ids[batch, None] != candidate_ids) | (not skip_own_id)
            index_pairs.append(
                np.argwhere(sorted_lists.best(queries[batch], eligible, k)) + [start, 0]
            )
    query_idx, candidate_idx = np.concatenate(index_pairs).T
    scores = np.einsum("ij,ij->i", queries[query_idx], vectors[candidate_idx])
    keys = block["key"].to_numpy()[query_idx]
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "key": keys,
            "vec_id": candidate_ids[candidate_idx],
            "score": scores,
        }
    )


def _to_padded_matrix(chunks: list[pa.Array]) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the length of the longest."""
    list_type = pa.list_(pa.int64())
    vectors = pa.chunked_array(
        [chunk.cast(list_type) for chunk in chunks], list_type
    ).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix.ravel()[
        concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    ] = vectors.flatten().to_numpy()
    return matrix


class SortedLists:
    """Per-dimension lists of a shard's components, sorted ascending and scanned from both ends towards the middle.

    A positive query component needs the largest values of its list and a negative one the smallest, so a single scan
    serves all queries. Lists are scanned lazily, only to the depth that a query has required.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self._holders = np.argsort(vectors, axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._holders, axis=0)
        self._reader = self._read()
        self._stages: list[tuple[np.ndarray, np.ndarray]] = []
        self.entries_read = 0

    def best(self, queries: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
        """Return a mask of each query's top ``k`` among the ``eligible`` ones. Both masks are queries x candidates."""
        n = len(self._values)
        max_magnitude = (
            2.0
            * n
            * np.abs(queries).sum(axis=1).max()
            * np.abs(self._values[[0, -1]]).max()
        )
        dtype = np.float64 if max_magnitude < FLOAT64_EXACT_LIMIT else object
        candidate_mask, stage = eligible.copy(), 0
        while len(pending_queries := np.flatnonzero(candidate_mask.sum(axis=1) > k)):
            candidate_idx = np.flatnonzero(candidate_mask[pending_queries].any(axis=0))
            bound_sums, bound_widths = (
                matrix[candidate_idx].astype(dtype) for matrix in self._stage(stage)
            )
            # Scale scores by n so that subtracting the candidate index breaks ties in favour of the smaller id.
            weights = queries[pending_queries].astype(dtype) * n
            estimate = weights @ bound_sums.T - candidate_idx
            margin = np.abs(weights) @ bound_widths.T
            is_active = candidate_mask[pending_queries][:, candidate_idx]
            lower = np.where(is_active, estimate - margin, -math.inf)
            upper = estimate + margin
            threshold = np.partition(lower, -k, axis=1)[:, [-k]]
            candidate_mask[np.ix_(pending_queries, candidate_idx)] = is_active & (
                upper >= threshold
            )
            stage += 1
        return candidate_mask

    def _stage(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        if index == len(self._stages):
            self._stages.append(next(self._reader))
        return self._stages[index]

    def _read(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scan half of the remaining entries per step and yield the sum and difference of each component's bounds.

        An unseen component is bounded by the values at the two current scan positions of its list.
        """
        n, n_dims = self._values.shape
        compact_dtype = np.min_scalar_type(-2 * int(np.abs(self._values).max()) - 1)
        known = np.zeros((n, n_dims), np.int64)
        seen = np.zeros((n, n_dims), bool)
        low, high = 0, n
        while low < high:
            step = math.ceil((high - low) / 4)
            for scan_slice in (slice(low, low + step), slice(high - step, high)):
                np.put_along_axis(
                    known, self._holders[scan_slice], self._values[scan_slice], axis=0
                )
                np.put_along_axis(seen, self._holders[scan_slice], True, axis=0)
            low, high = low + step, high - step
            self.entries_read = int(seen.sum())
            lower = np.where(seen, known, self._values[low - 1])
            upper = np.where(seen, known, self._values[high])
            yield (upper + lower).astype(compact_dtype), (upper - lower).astype(
                compact_dtype
            )
