"""End-to-end tests for the corpus pipeline. All insults and personal data are synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from perigee.llm.corpus import SCHEMAS, read_table, resolve_tokenizer_file
from perigee.llm.pii import pseudonymise_text
from perigee.llm.queries import PIECE_MODEL, get_pseudonym_key
from perigee.session import create_local_df, materialise
from tests.compare import assert_rows
from tests.llm.samples import edge_case_rows, random_text, with_clashing_columns

BENCHMARK_ITEM = random_text(30, seed=77)


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows):
        docs = [(doc_id, text, None, "source", None) for doc_id, text in rows]
        for name, table_rows in {
            "documents": docs,
            "labels": [],
            "benchmark": [(0, BENCHMARK_ITEM)],
        }.items():
            df = with_clashing_columns(
                create_local_df(spark, table_rows, SCHEMAS[name])
            )
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_is_applied_and_preserves_schema(spark, corpus):
    pii_text = f"{random_text(50, seed=14)} jo@example.org"
    input_rows = [
        (1, f"{random_text(50, seed=11)} you stupid 1d10t"),
        (2, random_text(900, seed=12)),
        (3, f"{random_text(900, seed=12)} again"),
        (4, f"{random_text(50, seed=13)} {BENCHMARK_ITEM}"),
        (5, pii_text),
    ]
    corpus_dir = corpus(input_rows + edge_case_rows())
    docs = read_table(spark, corpus_dir, "documents")
    dropped_ids_by_stage = {
        "toxicity": [1],
        "near_duplicates": [3, 9001, 9002, 9100],
        "decontamination": [4],
    }
    remaining_rows = input_rows + edge_case_rows()
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, corpus_dir), name)
        for doc_id in dropped_ids_by_stage.get(name, []):
            remaining_rows.remove(
                next(row for row in remaining_rows if row[0] == doc_id)
            )
        assert docs.dtypes == expected_dtypes
        assert_rows(docs.select("doc_id"), [row[:1] for row in remaining_rows])

    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_file(PIECE_MODEL))
    )
    pseudonymised_rows = [
        (i, pseudonymise_text(text or "", get_pseudonym_key(spark))[0])
        for i, text in remaining_rows
    ]
    assert (5, pii_text) not in pseudonymised_rows
    expected = [
        (i, len(ids := tokenizer.encode(text)), ids) for i, text in pseudonymised_rows
    ]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert_rows(encoded.select("doc_id", "n_tokens", "ids"), expected)


def test_empty_corpus_returns_no_rows(spark, corpus):
    result = corpus_pipeline.run(spark, corpus([]))
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    assert result.isEmpty()
