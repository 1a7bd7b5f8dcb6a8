"""Join every word in a corpus to a vocabulary table without exploding to one row per word.

Exploding and regrouping a corpus shuffles several times its size and sends every occurrence of
"the" to the same task. Instead, documents are grouped into blocks within their input partition.
Each block stores a dictionary of its distinct keys and a compressed code for each position:

1. `build_key_blocks` builds the blocks and hash-partitions each dictionary into buckets.
2. `KeyBlocks.look_up` shuffles by bucket, so each distinct key is looked up once, by one task.
3. The values are shuffled back to their blocks, where the codes map them to document positions.

A key is shuffled once per block regardless of its frequency, so hot keys cause no skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, when

from perigee.llm.batches import (
    Batches,
    from_binary,
    map_shards,
    lengths_to_offsets,
    sliced,
    to_binary,
)
from perigee.session import materialise

BLOCK_KEYS = 5_000_000
BUCKET_TEXT_BYTES = 32 << 20
_MIN_BUCKETS = 8
_MAX_TASKS = 2**31 - 1

# In addition to one row per bucket, a block has a directory row mapping codes to buckets and one
# codes row per part. These sentinel bucket IDs sort them before and after the bucket rows.
_DIRECTORY, _CODES = -1, 2**31 - 1
_SCHEMA = "block bigint, bucket int, doc_ids array<bigint>, payload array<binary>"
_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "payload": pa.list_(pa.binary()),
    }
)

KeySplitter = Callable[[pa.Array], tuple[pa.BinaryArray, np.ndarray]]
BucketPartitioner = Callable[[pa.BinaryArray, int], np.ndarray]


class Bucket(NamedTuple):
    """A bucket's distinct keys, their frequencies in `counted` documents, and its side input."""

    keys: pa.BinaryArray
    counts: np.ndarray
    side: bytes | None


class JoinedDocuments(NamedTuple):
    """A batch of documents, with document `i`'s values at `values[offsets[i]:offsets[i + 1]]`."""

    doc_ids: pa.Int64Array
    offsets: np.ndarray
    values: pa.BinaryArray


@dataclass(frozen=True)
class KeyBlocks:
    """A corpus represented as dictionary-encoded blocks."""

    rows: DataFrame
    buckets: int
    is_stored: bool = False

    def stored(self) -> "KeyBlocks":
        """Materialise the blocks to shared storage to avoid recomputing them."""
        if self.is_stored:
            return self
        return KeyBlocks(materialise(self.rows, "blocks"), self.buckets, is_stored=True)

    def summarise(
        self, summary_fn: Callable[[Bucket], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply `summary_fn` to each bucket and return the resulting rows."""
        return map_shards(
            self._requests(),
            "bucket",
            self.buckets,
            lambda batches: [summary_fn(_merge_bucket_requests(batches)[0])],
            schema,
        )

    def look_up(
        self,
        lookup_fn: Callable[[Bucket], pa.BinaryArray],
        output_fn: Callable[[JoinedDocuments], pa.RecordBatch],
        schema: str,
        side: DataFrame | None = None,
    ) -> DataFrame:
        """Look up each distinct key and pass the documents, with values in order, to `output_fn`.

        `side` has at most one row per bucket: the bucket ID and a binary side input for `lookup_fn`.
        """

        def resolve_requests(batches: Batches) -> Batches:
            first_batch = next(batches)
            batches = (
                batch.drop_columns("route") for batch in chain([first_batch], batches)
            )
            if first_batch["route"][0].as_py() < 0:
                yield from (batch.cast(_ARROW_SCHEMA) for batch in batches)
                return
            bucket, requests = _merge_bucket_requests(batches)
            values = lookup_fn(bucket)
            responses = [
                {**header, "payload": _pack_strings(values.take(codes))}
                for header, codes in requests
            ]
            yield pa.RecordBatch.from_pylist(responses, _ARROW_SCHEMA)

        # Unmaterialised codes pass through the request shuffle, with one routing key per block.
        input_df = self._requests() if self.is_stored else self.rows
        if side is not None:
            side = side.toDF("bucket", "side").select(
                "bucket", array("side").alias("payload")
            )
            input_df = input_df.unionByName(side, allowMissingColumns=True)
        routing_key = when(_is_request(), col("bucket")).otherwise(-1 - col("block"))
        routed_df = input_df.withColumn("route", routing_key)
        responses_df = map_shards(
            routed_df, "route", self.buckets, resolve_requests, _SCHEMA
        )
        if self.is_stored:
            responses_df = responses_df.unionByName(self.rows.filter(~_is_request()))
        return map_shards(
            responses_df,
            "block",
            self.buckets,
            lambda batches: map(output_fn, _decode_block(batches)),
            schema,
            order=["bucket"],
        )

    def _requests(self) -> DataFrame:
        return self.rows.filter(_is_request())


def estimate_bucket_count(text_bytes: int) -> int:
    """Estimate the bucket count so that each bucket gets about as many keys as one block holds."""
    return max(_MIN_BUCKETS, math.ceil(text_bytes / BUCKET_TEXT_BYTES))


def hash_bucket(keys: pa.BinaryArray, buckets: int) -> np.ndarray:
    """Hash each key to a bucket ID, distributing the keys evenly."""
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, keys.to_numpy(False)), np.uint64, len(keys)
    )
    return hashes % np.uint64(buckets)


def build_key_blocks(
    docs_df: DataFrame,
    split_fn: KeySplitter,
    buckets: int,
    partition_fn: BucketPartitioner = hash_bucket,
    block_keys: int = BLOCK_KEYS,
) -> KeyBlocks:
    """Encode `docs_df` (`doc_id`, a non-null `text` and a boolean `counted`) into blocks.

    `split_fn` returns all keys of the given texts in order, plus the key count per text. A retried
    task must produce identical blocks. File scans satisfy this because their row order is
    deterministic; blocks from any other input are materialised immediately.
    """

    def encode_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        for block_index, parts in enumerate(
            _iter_blocks(batches, split_fn, block_keys)
        ):
            yield from _encode_block(
                block_index * _MAX_TASKS + partition_id, parts, buckets, partition_fn
            )

    blocks = KeyBlocks(docs_df.mapInArrow(encode_partition, _SCHEMA), buckets)
    plan = docs_df._jdf.queryExecution().executedPlan().toString()
    return blocks if "FileScan" in plan and "Exchange" not in plan else blocks.stored()


def _is_request() -> Column:
    return ~col("bucket").isin(_DIRECTORY, _CODES)


class _BlockPart(NamedTuple):
    """A batch of documents, encoded with a local dictionary until its block is complete."""

    doc_ids: list[int | None]
    lengths: np.ndarray
    keys: pa.BinaryArray
    codes: np.ndarray
    counted: np.ndarray


def _iter_blocks(
    batches: Batches, split_fn: KeySplitter, block_keys: int
) -> Iterator[list[_BlockPart]]:
    parts, size = [], 0
    for batch in sliced(batches):
        keys, lengths = split_fn(batch["text"])
        counted_mask = np.repeat(
            batch["counted"].to_numpy(zero_copy_only=False), lengths
        )
        parts.append(
            _BlockPart(
                batch["doc_id"].to_pylist(),
                lengths,
                *_dictionary_encode([keys]),
                counted_mask,
            )
        )
        size += len(keys) + len(batch)
        if size >= block_keys:
            yield parts
            parts.clear()
            size = 0
    if parts:
        yield parts


def _encode_block(
    block_id: int,
    parts: Sequence[_BlockPart],
    buckets: int,
    partition_fn: BucketPartitioner,
) -> Batches:
    def to_record_batch(rows: Iterable[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"block": block_id, **row} for row in rows], _ARROW_SCHEMA
        )

    keys, merged_codes = _dictionary_encode([part.keys for part in parts])
    code_maps = np.split(
        merged_codes, lengths_to_offsets([len(part.keys) for part in parts])[1:-1]
    )
    frequencies, counts = np.zeros((2, len(keys)), np.int64)
    for part, code_map in zip(parts, code_maps):
        frequencies[code_map] += np.bincount(part.codes, minlength=len(code_map))
        counts[code_map] += np.bincount(
            part.codes[part.counted], minlength=len(code_map)
        )

    # Give frequent keys small codes and keep rare keys sorted so that both compress well.
    frequency_table = pa.table({"uses": frequencies, "key": keys})
    order = pc.sort_indices(
        frequency_table, [("uses", "descending"), ("key", "ascending")]
    ).to_numpy()
    keys = keys.take(order)
    counts = counts[order]
    ranks = _invert_permutation(order)
    for part, code_map in zip(parts, code_maps):
        payload = [_pack(part.lengths), _pack(ranks[code_map][part.codes])]
        yield to_record_batch(
            [{"bucket": _CODES, "doc_ids": part.doc_ids, "payload": payload}]
        )

    bucket_ids = partition_fn(keys, buckets)
    rows = [{"bucket": _DIRECTORY, "payload": [_pack(bucket_ids)]}]
    bucket_order = np.argsort(bucket_ids, kind="stable")
    distinct_buckets, starts = np.unique(bucket_ids[bucket_order], return_index=True)
    for bucket_id, key_indices in zip(
        distinct_buckets.tolist(), np.split(bucket_order, starts[1:])
    ):
        payload = [*_pack_strings(keys.take(key_indices)), _pack(counts[key_indices])]
        rows.append({"bucket": bucket_id, "payload": payload})
    yield to_record_batch(rows)


def _merge_bucket_requests(
    batches: Batches,
) -> tuple[Bucket, list[tuple[dict, np.ndarray]]]:
    """Merge requests into a `Bucket` and return it with each request's header and key indices."""
    headers = []
    requested_keys = []
    counts = [np.empty(0, np.uint32)]
    side = None
    for row in _rows(batches):
        payload = row.pop("payload")
        if row["block"] is None:
            (side,) = payload
        else:
            headers.append(row)
            requested_keys.append(_unpack_strings(*payload[:2]))
            counts.append(_unpack(payload[2]))
    keys, codes = _dictionary_encode(requested_keys)
    total_counts = np.bincount(codes, np.concatenate(counts), len(keys)).astype(
        np.int64
    )
    codes_by_request = np.split(
        codes, lengths_to_offsets([len(chunk) for chunk in requested_keys])[1:-1]
    )
    return Bucket(keys, total_counts, side), list(zip(headers, codes_by_request))


def _decode_block(batches: Batches) -> Iterator[JoinedDocuments]:
    """Decode a block from its directory row, lookup responses in bucket order, then codes rows."""
    rows = _rows(batches)
    bucket_ids = _unpack(*next(rows)["payload"])
    value_chunks = []
    values = None
    for row in rows:
        if row["bucket"] != _CODES:
            value_chunks.append(_unpack_strings(*row["payload"]))
            continue
        if values is None:
            values = pa.chunked_array(value_chunks, pa.binary()).combine_chunks()
            values = values.take(
                _invert_permutation(np.argsort(bucket_ids, kind="stable"))
            )
        lengths, codes = map(_unpack, row["payload"])
        yield JoinedDocuments(
            pa.array(row["doc_ids"], pa.int64()),
            lengths_to_offsets(lengths),
            values.take(codes),
        )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _dictionary_encode(
    chunks: Sequence[pa.BinaryArray],
) -> tuple[pa.BinaryArray, np.ndarray]:
    # Arrow's default memory pool would retain the hash table's memory for the worker's lifetime.
    pool = pa.system_memory_pool()
    encoded = pc.dictionary_encode(
        pa.chunked_array(chunks, pa.binary()), memory_pool=pool
    ).chunks
    if not encoded:
        return pa.array([], pa.binary()), np.empty(0, np.int32)
    return encoded[-1].dictionary, np.concatenate(
        [chunk.indices.to_numpy() for chunk in encoded]
    )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers, since each byte plane has its own distribution."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view("<u4")


def _pack_strings(strings: pa.BinaryArray) -> list[bytes]:
    data, offsets = from_binary(strings)
    return [_pack(np.diff(offsets)), zstandard.compress(data.tobytes(), 3)]


def _unpack_strings(packed_lengths: bytes, packed_data: bytes) -> pa.BinaryArray:
    data = np.frombuffer(zstandard.decompress(packed_data), np.uint8)
    return to_binary(data, lengths_to_offsets(_unpack(packed_lengths)))
