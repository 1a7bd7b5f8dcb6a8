"""Approximate maximum inner product search using multiprobe LSH and exact reranking.

Vectors are hash-partitioned by id into shards and queries into blocks, and each task searches one
shard for one block. Every shard has its own hash tables, so even a skewed bucket holding a third of
all vectors is spread over all tasks. An extra coordinate gives all vectors the same norm, which
reduces maximum inner product to minimum Euclidean distance, the metric that the hashes preserve.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    hypot,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from perigee.llm.batches import Batches, map_shards
from perigee.llm.multiprobe import HashFamily, HashTables, build_probe_sequence
from perigee.session import materialise

logger = logging.getLogger(__name__)

SHARD_VALUES = 4_000_000
BLOCK_QUERIES = 20_000
TUNING_QUERIES = 200
MAX_PROBES = 4096

_MIN_SHARDS = 6
_WIDTH_IN_DISTANCES = 2.0
_QUERIES_PER_BATCH = 1000
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"

# Takes a shard's vectors and returns a function that maps a query to its candidate indices.
CandidateFinder = Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class SearchPlan:
    """The hash functions, the per-table probe sequence, and the recall measured during tuning."""

    family: HashFamily
    crossings: np.ndarray
    longest: float
    recall: float = 0.0

    def finder(self, vectors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        tables = HashTables(self.family, self.lift(vectors))
        return lambda query: tables.candidates(self.probes(query))

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Scale vectors into the unit ball and append a coordinate that gives them unit norm."""
        scaled = vectors / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        )

    def probes(self, query: np.ndarray) -> np.ndarray:
        return self.family.probes(
            np.append(query / math.hypot(*query), 0), self.crossings
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    target_recall: float = 0.96,
    tables: int = 24,
    projections: int = 10,
    tuning_queries: int = TUNING_QUERIES,
    shard_values: int = SHARD_VALUES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank` (1-based), `vec_id`, `score`.

    The score is the exact inner product in double precision, and ties go to the smaller id. A query
    never matches its own id. Every vector is indexed. The cell width and the number of probes are
    tuned against brute force on at most `tuning_queries` queries, until they reach `target_recall`.
    A query whose probes find fewer than `k` matches falls back to brute force.

    Rows are dropped if their id is null, or their vector is null, zero, has a null or non-finite
    component, or does not have the most common dimension. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored, and the result is empty if there
    are no vectors or no queries.
    """
    vectors, queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    by_dimension = vectors.groupBy(size("vector").alias("length"))
    stats_df = by_dimension.agg(F.count("*").alias("rows"), F.max("norm"))
    dimensions, num_rows, max_norm = stats_df.orderBy(
        desc("rows"), "length"
    ).first() or (0, 0, 0)
    vectors, queries = (
        _deduplicate_vectors(df, dimensions) for df in (vectors, queries)
    )
    num_shards = max(_MIN_SHARDS, math.ceil(num_rows * dimensions / shard_values))

    def run_search(
        query_df: DataFrame, finder: CandidateFinder, num_queries: int
    ) -> DataFrame:
        num_blocks = max(1, math.ceil(num_queries / block_queries))
        return _search(vectors, query_df, k, finder, num_shards, num_blocks)

    sample_df = queries.orderBy(xxhash64("id")).limit(tuning_queries)
    ground_truth_df = run_search(sample_df, _brute_force_finder, tuning_queries)
    plan = _tune_search_plan(
        ground_truth_df,
        vectors,
        sample_df,
        max_norm,
        target_recall,
        tables,
        projections,
    )
    if plan is None:
        return run_search(queries, _brute_force_finder, queries.count())

    logger.info(
        "%d probes a table reach a recall of %.3f", len(plan.crossings), plan.recall
    )
    matches_df = materialise(
        run_search(queries, plan.finder, queries.count()), "neighbours"
    )
    complete_df = matches_df.filter(col("rank") == k).select("query_id")
    incomplete_df = queries.join(complete_df.toDF("id"), "id", "left_anti")
    if not (count := incomplete_df.count()):
        return matches_df
    return matches_df.join(complete_df, "query_id", "left_semi").union(
        run_search(incomplete_df, _brute_force_finder, count)
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = col(vector_column).cast("array<double>")
    norm = aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))
    df = df.select(col(id_column).cast("bigint"), vector, norm).toDF(
        "id", "vector", "norm"
    )
    return df.filter(
        col("id").isNotNull() & (col("norm") > 0) & (col("norm") < math.inf)
    )


def _deduplicate_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    valid_df = df.filter(size("vector") == dimensions)
    return materialise(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _brute_force_finder(vectors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    return lambda query: np.arange(len(vectors))


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    finder: CandidateFinder,
    num_shards: int,
    num_blocks: int,
) -> DataFrame:
    """Rerank the candidates for each query block in each shard, then merge the per-shard top `k`."""

    def search_shard(batches: Batches) -> Batches:
        vector_batches, query_batches = [], []
        for batch in batches:
            vector_batches.append(batch.filter(pc.invert(batch["is_query"])))
            if len(vector_batches[-1]) < len(batch):
                query_batches.append(batch.filter(batch["is_query"]))
                break
        shard = pa.Table.from_batches(vector_batches)
        if not len(shard):
            return
        ids = shard["id"].to_numpy()
        matrix = _to_matrix(shard["vector"])
        find_candidates = finder(matrix)
        for batch in chain(query_batches, batches):
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                yield _rerank(
                    batch.slice(start, _QUERIES_PER_BATCH),
                    ids,
                    matrix,
                    find_candidates,
                    k,
                )

    def assign_tasks(
        df: DataFrame, is_query: bool, num_partitions: int, num_replicas: int
    ) -> DataFrame:
        partition_id = pmod(xxhash64("id"), lit(num_partitions))
        df = df.withColumn("other", explode(sequence(lit(0), lit(num_replicas - 1))))
        block, shard = (
            (partition_id, col("other")) if is_query else (col("other"), partition_id)
        )
        task = (block.cast("bigint") * num_shards + shard).alias("task")
        return df.select(task, lit(is_query).alias("is_query"), "id", "vector")

    tasks_df = assign_tasks(vectors, False, num_shards, num_blocks).union(
        assign_tasks(queries, True, num_blocks, num_shards)
    )
    hits_df = map_shards(
        tasks_df,
        "task",
        num_shards * num_blocks,
        search_shard,
        _HITS_SCHEMA,
        order=["is_query"],
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _rerank(
    queries: pa.RecordBatch,
    ids: np.ndarray,
    matrix: np.ndarray,
    find_candidates: Callable,
    k: int,
) -> pa.RecordBatch:
    query_ids = queries["id"].to_numpy()
    matches = []
    scores = []
    for query_id, query in zip(query_ids, _to_matrix(queries["vector"])):
        candidates = find_candidates(query)
        candidates = candidates[ids[candidates] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
        score = np.einsum("ij,j->i", matrix[candidates], query)
        if len(score) > k:
            top_k_mask = score >= np.partition(score, -k)[-k]
            candidates = candidates[top_k_mask]
            score = score[top_k_mask]
        top_k = np.lexsort((ids[candidates], -score))[:k]
        matches.append(ids[candidates[top_k]])
        scores.append(score[top_k])
    columns = {
        "query_id": np.repeat(query_ids, list(map(len, matches))),
        "vec_id": np.concatenate(matches),
        "score": np.concatenate(scores),
    }
    return pa.record_batch(columns)


def _tune_search_plan(
    ground_truth_df: DataFrame,
    vectors: DataFrame,
    sample_df: DataFrame,
    max_norm: float,
    target_recall: float,
    tables: int,
    projections: int,
) -> SearchPlan | None:
    """Return the plan with the fewest probes that reaches `target_recall`.

    Returns None if `ground_truth_df` is empty.
    """
    query_df = sample_df.toDF("query_id", "query")
    pairs = vectors.toDF("vec_id", "vector").join(broadcast(ground_truth_df), "vec_id")
    pairs = pairs.join(broadcast(query_df), "query_id").toArrow().sort_by("query_id")
    if not len(pairs):
        return None
    queries = _to_matrix(pairs["query"])
    matches = _to_matrix(pairs["vector"])
    cosines = (
        pairs["score"].to_numpy()
        / np.hypot.reduce(queries, axis=1, initial=0)
        / max_norm
    )
    p90_distance = np.quantile(
        np.sqrt(np.maximum(1e-6, 2 - 2 * np.nan_to_num(cosines))), 0.9
    )
    _, query_starts = np.unique(pairs["query_id"].to_numpy(), return_index=True)

    perturbations = build_probe_sequence(projections, MAX_PROBES)
    width = _WIDTH_IN_DISTANCES * p90_distance
    while True:
        family = HashFamily.draw(matches.shape[1] + 1, width, tables, projections)
        plan = SearchPlan(family, perturbations, max_norm)
        groups = zip(queries[query_starts], np.split(matches, query_starts[1:]))
        required_probes = np.concatenate(
            [list(_count_required_probes(plan, *group)) for group in groups]
        )
        num_probes = np.quantile(required_probes, target_recall, method="higher")
        if num_probes <= len(perturbations):
            return replace(
                plan,
                crossings=perturbations[:num_probes],
                recall=np.mean(required_probes <= num_probes),
            )
        width *= 1.5


def _count_required_probes(
    plan: SearchPlan, query: np.ndarray, matches: np.ndarray
) -> Iterator[int]:
    """Yield the probes per table needed to find each match, or the probe count + 1 if not found."""
    probes = plan.probes(query)
    for buckets in plan.family.buckets(plan.lift(matches)):
        hits = np.flatnonzero(probes == buckets)
        yield (hits[0] // len(buckets) if len(hits) else len(probes)) + 1


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
