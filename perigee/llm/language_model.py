"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Texts are tokenised by lower-casing A to Z, splitting on ASCII whitespace and appending one end
token. Training counts every n-gram of every document: tasks pre-aggregate their counts, shuffle
them to shards by key, and each shard builds its own part of the filter. The filter does not store
keys, so an n-gram costs about two bytes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, octet_length

from perigee.llm.batches import (
    Batches,
    from_binary,
    map_shards,
    lengths_to_offsets,
    sliced,
    to_binary,
)
from perigee.llm.blocks import (
    Bucket,
    JoinedDocuments,
    estimate_bucket_count,
    build_key_blocks,
)
from perigee.llm.bloom import LogFrequencyCode, splitmix64_mix, get_shard_ids
from perigee.llm.corpus import count_text_bytes, text_or_empty
from perigee.session import materialise

ORDER = 2
MAX_BROADCAST_BYTES = 256 << 20
SHARD_TEXT_BYTES = 12 << 20

# Words never contain whitespace, so they cannot collide with the end token.
_END_TOKEN = b"\n"
_MIN_SHARDS = 8
_KEYS_PER_FLUSH = 4_000_000
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, score double"


@dataclass(frozen=True)
class Smoothing:
    """Witten-Bell interpolation: `P(w | h) = (c(hw) + a * P(w | shorter h)) / (c(h) + a)`.

    The weight `a` approximates the number of distinct words that follow `h`. The filter does not
    store that number, so it is estimated by Heaps' law as `strength * c(h) ** exponent`. Unigrams
    use add-one smoothing, which reserves probability mass for out-of-vocabulary words.
    """

    strength: float = 8.0
    exponent: float = 0.75


@dataclass(frozen=True)
class Estimator:
    """Computes the probability of a text from its n-gram counts."""

    order: int
    smoothing: Smoothing
    documents: int
    tokens: int
    vocabulary: int

    def log10_probabilities(
        self, counts: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the sum of the log10 token probabilities for each text.

        `counts[i, n]` is the count of the (n + 1)-gram ending at token `i`.
        """
        ngram_counts = counts[:, 0]
        probability = np.minimum(
            1, (ngram_counts + 1) / (self.tokens + self.vocabulary + 1)
        )
        for n in range(1, self.order):
            context_counts = _lag_within_texts(ngram_counts, offsets, self.documents)
            # An n-gram is never more frequent than its parts, so capping removes most false positives.
            ngram_counts = np.minimum(
                counts[:, n], np.minimum(context_counts, ngram_counts)
            )
            weight = (
                self.smoothing.strength
                * np.maximum(context_counts, 1) ** self.smoothing.exponent
            )
            probability = (ngram_counts + weight * probability) / (
                context_counts + weight
            )
        return np.add.reduceat(np.log10(probability), offsets[:-1])

    def scores(
        self, doc_ids: pa.Array, counts: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        score = self.log10_probabilities(counts.reshape(-1, self.order), offsets)
        return pa.record_batch(
            {"doc_id": doc_ids, "n_tokens": np.diff(offsets), "score": score}
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `filter` is a materialised table with the `bits` of each non-empty `shard`."""

    filter: DataFrame
    filter_bytes: int
    shards: int
    code: LogFrequencyCode
    estimator: Estimator

    def score(
        self,
        docs: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Return the integer id, `n_tokens` and `score` (log10 probability) of each input row.

        A null or empty text is scored as just the end token, and long texts are not truncated.
        Rows with a duplicate or null id are scored like any other, and other columns are ignored.

        The filter is broadcast to avoid a shuffle. If it exceeds `max_broadcast_bytes`, the lookup
        keys are shuffled to its shards instead. Both strategies produce the same scores.
        """
        texts = _select_texts(docs, id_column, text_column)
        can_broadcast = self.filter_bytes <= max_broadcast_bytes
        scores_df = (
            self._score_in_place(texts)
            if can_broadcast
            else self._score_at_shards(texts)
        )
        return scores_df.withColumnRenamed("doc_id", id_column)

    def _score_in_place(self, texts: DataFrame) -> DataFrame:
        code = self.code
        estimator = self.estimator
        broadcast_filter = self._broadcast()

        def score_batches(batches: Batches) -> Batches:
            for batch in sliced(batches):
                keys, offsets = hash_ngrams(batch["text"], estimator.order)
                unique_keys, inverse_indices = np.unique(
                    keys.ravel(), return_inverse=True
                )
                counts = code.read(unique_keys, *broadcast_filter.value)[
                    inverse_indices
                ]
                yield estimator.scores(batch["doc_id"], counts, offsets)

        return texts.mapInArrow(score_batches, _SCORES_SCHEMA)

    def _score_at_shards(self, texts: DataFrame) -> DataFrame:
        code, estimator = self.code, self.estimator

        def extract_keys(column: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
            keys, offsets = hash_ngrams(column, estimator.order)
            return to_binary(keys.ravel()), np.diff(offsets) * estimator.order

        def assign_shards(keys: pa.BinaryArray, num_shards: int) -> np.ndarray:
            return get_shard_ids(from_binary(keys, np.uint64)[0], num_shards)

        def look_up_counts(bucket: Bucket) -> pa.BinaryArray:
            keys, _ = from_binary(bucket.keys, np.uint64)
            bits = np.frombuffer(bucket.side or b"", np.uint8)
            return to_binary(code.read(keys, bits, lengths_to_offsets([len(bits)])))

        def score_documents(joined: JoinedDocuments) -> pa.RecordBatch:
            counts, _ = from_binary(joined.values, np.float64)
            return estimator.scores(
                joined.doc_ids, counts, joined.offsets // estimator.order
            )

        blocks = build_key_blocks(
            texts.withColumn("counted", lit(False)),
            extract_keys,
            self.shards,
            assign_shards,
        )
        return blocks.look_up(
            look_up_counts, score_documents, _SCORES_SCHEMA, side=self.filter
        )

    def _broadcast(self) -> Broadcast:
        table = self.filter.toArrow().sort_by("shard")
        bits, offsets = from_binary(table["bits"].combine_chunks())
        shard_sizes = np.zeros(self.shards, np.int64)
        shard_sizes[table["shard"].to_numpy()] = np.diff(offsets)
        return self.filter.sparkSession.sparkContext.broadcast(
            (bits, lengths_to_offsets(shard_sizes))
        )


def train(
    docs: DataFrame,
    *,
    text_column: str = "text",
    order: int = ORDER,
    code: LogFrequencyCode = LogFrequencyCode(),
    smoothing: Smoothing = Smoothing(),
) -> LanguageModel:
    """Train a model by counting the n-grams of up to `order` tokens in all texts.

    Rows are not deduplicated, and a null text is treated as empty. A model trained on no rows has
    only the unknown word in its vocabulary, and gives every text a score of 0.
    """
    texts = docs.select(text_or_empty(text_column).alias("text"))
    num_docs, text_bytes = docs.agg(
        count("*"), F.sum(octet_length(text_column))
    ).first()
    num_shards = max(
        _MIN_SHARDS, math.ceil((text_bytes or 0) * max(1, order - 1) / SHARD_TEXT_BYTES)
    )

    def count_ngrams(batches: Batches) -> Batches:
        for key_arrays in _buffer_keys(batches, order):
            for n in range(order):
                yield _compute_partial_counts(
                    n + 1, [keys[:, n] for keys in key_arrays], num_shards
                )

    def build_filter_shard(batches: Batches) -> Batches:
        partial_counts = pa.Table.from_batches(batches)
        unigram_keys, unigram_counts = _merge_counts(
            partial_counts.filter(partial_counts["n"].to_numpy() == 1)
        )
        columns = {
            "shard": partial_counts["shard"][:1].combine_chunks(),
            "bits": [code.build(*_merge_counts(partial_counts))],
            "tokens": [int(unigram_counts.sum())],
            "vocabulary": [len(unigram_keys)],
        }
        yield pa.record_batch(columns)

    partial_counts_df = texts.mapInArrow(
        count_ngrams, "shard int, n int, keys binary, counts binary"
    )
    schema = "shard int, bits binary, tokens bigint, vocabulary bigint"
    filter_df = materialise(
        map_shards(partial_counts_df, "shard", num_shards, build_filter_shard, schema),
        "ngram-filter",
    )
    totals = filter_df.agg(
        F.sum(length("bits")), F.sum("tokens"), F.sum("vocabulary")
    ).first()
    filter_bytes, num_tokens, vocab_size = (total or 0 for total in totals)
    estimator = Estimator(order, smoothing, num_docs, num_tokens, vocab_size)
    return LanguageModel(
        filter_df.select("shard", "bits"), filter_bytes, num_shards, code, estimator
    )


def unigram_baseline(
    docs: DataFrame,
    is_training: Column,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute baseline scores from exact training token counts with add-one smoothing.

    Returns one row per input row: its integer id, `n_known` (the number of its tokens seen in
    training), `train_tokens` and `base_score`. Rows are handled as in `LanguageModel.score`, and a
    null `is_training` is treated as false.
    """
    texts = _select_texts(
        docs, id_column, text_column, is_training.eqNullSafe(True).alias("counted")
    )
    blocks = build_key_blocks(
        texts,
        _tokenize_texts,
        estimate_bucket_count(count_text_bytes(docs, text_column)),
    ).stored()

    def summarise_bucket(bucket: Bucket) -> pa.RecordBatch:
        bucket_vocab_size = np.count_nonzero(bucket.counts)
        return pa.record_batch(
            {"tokens": [bucket.counts.sum()], "vocabulary": [bucket_vocab_size]}
        )

    totals = (
        blocks.summarise(summarise_bucket, "tokens bigint, vocabulary bigint")
        .groupBy()
        .sum()
        .first()
    )
    num_tokens, vocab_size = (total or 0 for total in totals)

    def score_documents(joined: JoinedDocuments) -> pa.RecordBatch:
        counts = from_binary(joined.values, np.int64)[0]
        doc_starts = joined.offsets[:-1]
        log_probs = np.log10((counts + 1) / (num_tokens + vocab_size + 1))
        columns = {
            "doc_id": joined.doc_ids,
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(doc_starts), num_tokens, np.int64),
            "base_score": np.add.reduceat(log_probs, doc_starts),
        }
        return pa.record_batch(columns)

    schema = "doc_id bigint, n_known bigint, train_tokens bigint, base_score double"
    scores_df = blocks.look_up(
        lambda bucket: to_binary(bucket.counts), score_documents, schema
    )
    return scores_df.withColumnRenamed("doc_id", id_column)


def hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of n-gram hashes with one row per token, and the row offsets of the texts.

    Each row holds the hashes of the n-grams of length 1 to `order` ending at that token. The start
    of each text is padded with a sentinel that is distinct from any token.
    """
    token_hashes, lengths = _map_tokens(
        texts,
        lambda tokens: np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64),
    )
    offsets = lengths_to_offsets(lengths)
    keys = [token_hashes]
    for n in range(1, order):
        keys.append(
            splitmix64_mix(_lag_within_texts(keys[-1], offsets, n)) + token_hashes
        )
    return np.stack(keys, axis=1), offsets


def _select_texts(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    doc_id = col(id_column).cast("bigint").alias("doc_id")
    return docs.select(doc_id, text_or_empty(text_column).alias("text"), *extra_columns)


def _map_tokens(texts: pa.Array, transform: Callable) -> tuple:
    """Return `transform` applied to the flattened tokens, and the token count of each text."""
    tokens = [
        [*text.lower().split(), _END_TOKEN]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return transform(chain.from_iterable(tokens)), np.fromiter(
        map(len, tokens), np.int64
    )


def _tokenize_texts(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    return _map_tokens(texts, lambda tokens: pa.array(list(tokens), pa.binary()))


def _lag_within_texts(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _buffer_keys(batches: Batches, order: int) -> Iterator[list[np.ndarray]]:
    """Buffer keys up to the flush threshold so duplicates can be aggregated before the shuffle."""
    key_arrays, num_keys = [], 0
    for batch in sliced(batches):
        key_arrays.append(hash_ngrams(batch["text"], order)[0])
        num_keys += key_arrays[-1].size
        if num_keys >= _KEYS_PER_FLUSH:
            yield key_arrays
            key_arrays, num_keys = [], 0
    if key_arrays:
        yield key_arrays


def _compute_partial_counts(
    n: int, key_arrays: Sequence[np.ndarray], num_shards: int
) -> pa.RecordBatch:
    keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
    shard_ids, shard_starts = np.unique(
        get_shard_ids(keys, num_shards), return_index=True
    )
    offsets = np.append(shard_starts, len(keys))
    columns = {
        "shard": shard_ids.astype(np.int32),
        "n": np.full(len(shard_ids), n, np.int32),
        "keys": to_binary(keys, offsets),
        "counts": to_binary(counts.astype(np.uint32), offsets),
    }
    return pa.record_batch(columns)


def _merge_counts(partial_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, _ = from_binary(partial_counts["keys"].combine_chunks(), np.uint64)
    counts, _ = from_binary(partial_counts["counts"].combine_chunks(), np.uint32)
    unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse_indices, counts).astype(np.int64)
