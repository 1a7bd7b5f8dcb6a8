"""Tests for the Bloom filter and its n-gram language model against exact counts."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from perigee.llm.batches import lengths_to_offsets
from perigee.llm.bloom import LogFrequencyCode
from perigee.llm.corpus import in_fold, read_table
from perigee.llm.language_model import Smoothing, train, unigram_baseline
from perigee.llm.queries import language_model_scores
from tests.compare import assert_rows, collect_rows
from tests.llm.samples import documents, edge_case_rows, random_text, run_sql


def ngrams(text, order):
    tokens = [None] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def reference_scores(train_texts, texts, order):
    """Score texts by applying the model's formula to a dictionary of quantised counts."""
    train_ngrams = [ngram for text in train_texts for ngram in ngrams(text, order)]
    counts = Counter(ngram[start:] for ngram in train_ngrams for start in range(order))
    vocab_size = len({ngram[-1] for ngram in train_ngrams})
    smoothing = Smoothing()

    def quantised_count(ngram):
        if ngram[-1] is None:
            return len(train_texts)
        lower_bound = 2 ** (counts[ngram].bit_length() - 1) if counts[ngram] else 0
        return math.sqrt(lower_bound * (2 * lower_bound - 1))

    def probability(ngram):
        count = quantised_count(ngram[-1:])
        prob = (count + 1) / (len(train_ngrams) + vocab_size + 1)
        for size in range(2, order + 1):
            context_count = min(
                quantised_count(ngram[-size:-1]), max_count(ngram[-size:-1])
            )
            count = min(quantised_count(ngram[-size:]), context_count, count)
            weight = smoothing.strength * max(context_count, 1) ** smoothing.exponent
            prob = (count + weight * prob) / (context_count + weight)
        return prob

    def max_count(ngram):
        return len(train_texts) if ngram[0] is None else math.inf

    return [
        sum(math.log10(probability(ngram)) for ngram in ngrams(text, order))
        for text in texts
    ]


def test_bloom_filter_never_underestimates_level_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    code = LogFrequencyCode()
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = np.concatenate([rng.zipf(2, 50_000), np.zeros(50_000, int)])
    bits = np.frombuffer(code.build(keys, counts), np.uint8)
    estimates = code.read(keys, bits, lengths_to_offsets([len(bits)]))
    assert (estimates >= counts / math.sqrt(2)).all()
    assert np.mean(estimates > counts * math.sqrt(2)) < 1.3 / 2**code.hashes
    assert len(bits) < 3 * 50_000


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_with_and_without_broadcast(spark, order):
    train_rows = [
        *((n, random_text(80, n, vocabulary=50)) for n in range(100)),
        *edge_case_rows(),
    ]
    rows = [
        *train_rows[90:],
        (200, random_text(80, 200, vocabulary=60)),
        (201, "never seen"),
    ]
    model = train(
        documents(spark, train_rows), order=order, code=LogFrequencyCode(hashes=30)
    )
    scores = reference_scores(
        [text for _, text in train_rows], [text for _, text in rows], order
    )
    expected = [
        (i, len(ngrams(text, 1)), score) for (i, text), score in zip(rows, scores)
    ]
    assert_rows(model.score(documents(spark, rows)), expected)
    assert_rows(model.score(documents(spark, rows), max_broadcast_bytes=0), expected)


def test_score_depends_on_word_order(spark):
    model = train(documents(spark, [(n, "the cat sat on the mat") for n in range(50)]))
    docs = documents(
        spark, [(1, "the cat sat on the mat"), (2, "mat the on sat cat the")]
    )
    scores = dict(model.score(docs).select("doc_id", "score").collect())
    assert scores[1] > scores[2] + 2


def test_handles_empty_tables(spark):
    model = train(documents(spark, []))
    single_doc = documents(spark, [(1, "a b")])
    assert_rows(model.score(single_doc), [(1, 3, 0.0)])
    assert_rows(model.score(single_doc, max_broadcast_bytes=-1), [(1, 3, 0.0)])
    assert model.score(documents(spark, [])).isEmpty()
    assert unigram_baseline(documents(spark, []), lit(True)).isEmpty()


def test_unigram_baseline_matches_reference_sql_on_edge_cases(spark):
    docs = documents(spark, dict(edge_case_rows()).items())
    docs = docs.withColumn("is_training", col("doc_id") % 2 == 0)
    expected = run_sql(
        "unigram_baseline", documents=docs.select("doc_id", "text", "is_training")
    )
    assert_rows(unigram_baseline(docs, col("is_training")), collect_rows(expected))


def test_query_computes_exact_baseline_and_outperforms_it_on_held_out_texts(
    spark, extracts
):
    scores = language_model_scores(spark, extracts).toArrow()
    docs = read_table(spark, extracts, "documents")
    docs = docs.withColumn("is_training", ~in_fold("doc_id", folds=7, fold=2))
    expected = run_sql("unigram_baseline", documents=docs)
    assert_rows(scores.select(expected.column_names), collect_rows(expected))
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert (held_out.score - held_out.base_score).median() > 0


def test_query_scores_each_row_once_with_duplicate_and_null_ids(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        *((7, random_text(n, seed=n)) for n in range(20)),
        (None, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    doc_tokens = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    held_out = [i is not None and crc32(str(i).encode()) % 7 == 2 for i, _ in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(doc_tokens, held_out)
        if not is_held_out
        for token in tokens
    )
    expected = [
        (
            row[0],
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        for row, is_held_out, tokens in zip(rows, held_out, doc_tokens)
    ]
    scores = language_model_scores(spark, str(tmp_path))
    columns = ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens")
    assert_rows(scores.select(*columns), expected)
