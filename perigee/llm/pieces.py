"""SentencePiece encoding via a lookup table of deduplicated chunks, and decoding.

SentencePiece replaces spaces with a marker. If no piece has that marker after another character, no
piece can span a word boundary, and a text's ids are the concatenated ids of its *chunks* (a run of
markers and the word after it). Each distinct chunk in the corpus is then segmented once, and its
ids are joined back to every occurrence. A line feed also starts a chunk if the model has no piece
for it.
"""

from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit
from sentencepiece import SentencePieceProcessor

from perigee.llm.batches import from_binary, lengths_to_offsets, to_binary
from perigee.llm.blocks import (
    BLOCK_KEYS,
    Bucket,
    JoinedDocuments,
    estimate_bucket_count,
    build_key_blocks,
)
from perigee.llm.corpus import count_text_bytes, text_or_empty

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# A serialised `normalizer_spec` without character map, dummy prefix or whitespace removal.
# Protocol buffers merge when concatenated, so appending it to a model disables normalisation.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_CHUNKS_PER_CALL = 50_000


def encode(
    docs: DataFrame,
    model_file: str | Path,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_decoded: bool = False,
    block_keys: int = BLOCK_KEYS,
) -> DataFrame:
    """Return the integer id and token `ids` of each input row, exactly matching SentencePiece.

    No BOS or EOS id is added. Null and empty texts produce no ids, long texts are not truncated,
    and rows with a duplicate or null id are encoded like any other. Other columns are ignored.
    Raises `ValueError` if the model's pieces can span words.

    `with_decoded` adds the same column as `decode`, without a second Python worker per task.
    """
    model = _Model(docs.sparkSession, model_file)
    _require_pieces_within_words(SentencePieceProcessor(model_file=str(model_file)))
    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
        lit(False).alias("counted"),
    )
    num_buckets = estimate_bucket_count(count_text_bytes(docs, text_column))
    blocks = build_key_blocks(texts, model.chunks, num_buckets, block_keys=block_keys)

    def build_output_batch(joined: JoinedDocuments) -> pa.RecordBatch:
        batch = pa.record_batch(
            {"doc_id": joined.doc_ids, "ids": model.concatenate(joined)}
        )
        return (
            batch.append_column("decoded", model.decode(batch["ids"]))
            if with_decoded
            else batch
        )

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return blocks.look_up(model.segment, build_output_batch, schema).withColumnRenamed(
        "doc_id", id_column
    )


def decode(
    encoded_df: DataFrame, model_file: str | Path, *, ids_column: str = "ids"
) -> DataFrame:
    """Decode each list of token ids into a `decoded` column, replacing any column of that name.

    A null list decodes to an empty string, and nulls within a list are skipped.
    """
    model = _Model(encoded_df.sparkSession, model_file)

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return model.decode(id_lists)

    ids = coalesce(col(ids_column).cast("array<int>"), array().cast("array<int>"))
    return encoded_df.withColumn("decoded", decode_udf(ids))


class _Model:
    """A SentencePiece model, broadcast once and loaded lazily by each task."""

    def __init__(self, spark: SparkSession, model_file: str | Path):
        self._proto = spark.sparkContext.broadcast(Path(model_file).read_bytes())

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto.value)

    @cached_property
    def _id_type(self) -> type:
        return np.uint16 if self.processor.vocab_size() <= 2**16 else np.uint32

    @cached_property
    def _spells_out_line_feeds(self) -> bool:
        pieces = _list_pieces(self.processor)
        return "<0x0A>" in pieces and not any("\n" in piece for piece in pieces)

    def chunks(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Normalise texts and split them before each run of markers, which are kept as spaces."""
        normalised = [
            self.processor.normalize(text).replace(MARKER, " ")
            for text in texts.to_pylist()
        ]
        content, text_offsets = from_binary(pa.array(normalised, pa.string()))
        is_marker = content == ord(" ")
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
        if self._spells_out_line_feeds:
            is_boundary[:-1] |= content == ord("\n")
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return to_binary(content, chunk_offsets), np.diff(
            np.searchsorted(chunk_offsets, text_offsets)
        )

    def segment(self, bucket: Bucket) -> pa.BinaryArray:
        """Encode each distinct chunk in the bucket as token ids."""
        raw_processor = SentencePieceProcessor(
            model_proto=self._proto.value + _NO_NORMALISATION
        )
        encoded_batches = []
        for start in range(0, len(bucket.keys), _CHUNKS_PER_CALL):
            chunks = (
                bucket.keys.slice(start, _CHUNKS_PER_CALL).cast(pa.string()).to_pylist()
            )
            ids = raw_processor.encode(chunks, num_threads=1)
            flat_ids = np.fromiter(chain.from_iterable(ids), self._id_type)
            encoded_batches.append(
                to_binary(flat_ids, lengths_to_offsets(list(map(len, ids))))
            )
        return pa.chunked_array(encoded_batches, pa.binary()).combine_chunks()

    def concatenate(self, joined: JoinedDocuments) -> pa.ListArray:
        """Concatenate the token ids of each document's chunks, in order."""
        ids, chunk_offsets = from_binary(joined.values, self._id_type)
        offsets = pa.array(chunk_offsets[joined.offsets], pa.int32())
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        non_null_ids = (ids.values.drop_null().to_numpy().tolist() for ids in id_lists)
        return pa.array(
            map(self.processor.decode, non_null_ids), pa.string(), size=len(id_lists)
        )


def _list_pieces(processor: SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.vocab_size())))


def _require_pieces_within_words(processor: SentencePieceProcessor) -> None:
    for piece in _list_pieces(processor):
        if MARKER in piece.lstrip(MARKER):
            raise ValueError(
                f"The piece {piece!r} spans words, so words cannot be encoded alone"
            )
