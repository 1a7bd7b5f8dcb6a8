"""Tests comparing chunk-table SentencePiece encoding with the library's output on whole texts."""

import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from perigee.llm import pieces
from perigee.llm.corpus import read_table, resolve_tokenizer_file
from perigee.llm.queries import PIECE_MODEL, piece_digests
from perigee.session import create_local_df
from tests.compare import assert_rows
from tests.llm.samples import documents, edge_case_rows

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\t",
    "the",
    "The",
    "é",
    "雪",
    "😀",
    "<s>",
    "12",
    "ﬁ",
]


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


@pytest.mark.parametrize("block_keys", [1, 10**6])
def test_encode_and_decode_match_sentencepiece(
    spark, session_conf, model, library, block_keys
):
    session_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(2000)
    ]
    rows = [*enumerate(random_texts), (5000, "x" * 20_000), *edge_case_rows()]
    encoded = pieces.encode(documents(spark, rows), model, block_keys=block_keys)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert_rows(
        pieces.decode(encoded, model),
        [(i, ids, library.decode(ids)) for i, ids in expected],
    )


def test_handles_empty_tables_and_null_texts_and_token_ids(spark, model):
    assert pieces.encode(documents(spark, []), model).isEmpty()
    assert_rows(pieces.encode(documents(spark, [(1, None)]), model), [(1, [])])
    encoded = create_local_df(spark, [(None,), ([272, None],)], "ids array<int>")
    assert_rows(pieces.decode(encoded, model).select("decoded"), [("",), ("the",)])


def test_rejects_model_with_pieces_spanning_words(spark, model, tmp_path):
    piece = "of▁the".encode()
    # Append a protobuf-encoded entry to the model's list of pieces.
    entry = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    (tmp_path / "spanning.model").write_bytes(model.read_bytes() + entry)
    with pytest.raises(ValueError, match="spans words"):
        pieces.encode(documents(spark, []), tmp_path / "spanning.model")


def test_query_digests_match_sentencepiece(spark, extracts, library):
    def build_expected_row(row):
        ids = library.encode(row.text)
        texts = (",".join(map(str, ids)), library.decode(ids))
        return (
            row.doc_id,
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    rows = read_table(spark, extracts, "documents").collect()
    assert_rows(piece_digests(spark, extracts), map(build_expected_row, rows))
