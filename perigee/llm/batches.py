"""Helpers for processing Arrow record batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

SLICE_BYTES = 2 << 20

# Maximum tasks per shuffle, unless `spark.sql.shuffle.partitions` is higher.
_TASKS = 2000

Batches = Iterator[pa.RecordBatch]


def sliced(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Batches:
    """Split batches at row boundaries into slices with about `max_bytes` of text in `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        yield from _split_by_label(batch, lengths_to_offsets(sizes)[:-1] // max_bytes)


def map_shards(
    df: DataFrame,
    shard_col: str,
    num_shards: int,
    shard_fn: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Group rows by the integer `shard_col` and stream each shard, sorted by `order`, to `shard_fn`.

    Shard IDs are assigned to partitions round-robin to spread them evenly. If `num_shards` is very
    large, each task processes several in sequence. A shard is only held in memory if `shard_fn`
    buffers it.
    """

    def process_partition(batches: Batches) -> Batches:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_by_label(batch, batch[shard_col].to_numpy())
        )
        for _, shard_batches in groupby(
            chunks, key=lambda chunk: chunk[shard_col][0].as_py()
        ):
            yield from shard_fn(shard_batches)

    num_partitions = min(
        num_shards,
        max(_TASKS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
    partitioned_df = df.repartitionById(
        num_partitions, pmod(shard_col, lit(num_partitions)).cast("int")
    )
    return partitioned_df.sortWithinPartitions(shard_col, *order).mapInArrow(
        process_partition, schema
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.BinaryArray:
    """View a numeric array as a binary array, with one element per value or per `offsets` range."""
    offsets = np.arange(len(values) + 1) if offsets is None else offsets
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    strings: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's data as a flat `dtype` array, with each element's offset into it."""
    strings = strings.cast(pa.binary())
    if not len(strings):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, strings.offset * 4
    ).astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def _split_by_label(batch: pa.RecordBatch, labels: np.ndarray) -> Batches:
    """Split a batch into slices of consecutive rows with the same label."""
    boundaries = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1), len(labels)]
    return (
        batch.slice(start, end - start)
        for start, end in pairwise(boundaries)
        if end > start
    )
