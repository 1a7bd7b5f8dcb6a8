"""Tests for normalisation, matching, scoring and lexicon fitting. All insults are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, when

from perigee.llm.corpus import read_table
from perigee.llm.folding import normalise_words
from perigee.llm.queries import toxicity_scores
from perigee.llm.toxicity import (
    INSULTS,
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)
from perigee.session import create_local_df
from tests.compare import assert_rows
from tests.llm.samples import documents, edge_case_rows, get_physical_plan, random_text


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!", ["idiot*"]),
        ("1d10t, id!ots", ["idiot*", "idiot*"]),
        ("іdіοt", ["idiot*"]),
        ("ｓｔｕｐｉｄ $tup​id 𝐬𝐭𝐮𝐩𝐢𝐝", ["stupid"] * 3),
        ("1o53r", ["loser"]),
        ("shut \n up", ["shut up"]),
        ("an oxymoron in the trashy novel", []),
        ("the trash can and the TR4SH-CAN", []),
        ("trash can, you trash", ["trash"]),
        ("trash cannot", ["trash"]),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, terms):
    assert LexiconMatcher(INSULTS).matches(normalise_words(text)) == terms


def test_normalisation_drops_numbers_and_preserves_accents():
    assert normalise_words("Room 455, $55! Élan") == ["room", "élan"]


@given(st.lists(st.sampled_from(["ab", "abc", "abcd", "c", "x"]), max_size=12))
def test_automaton_matches_regex_reference(words):
    lexicon = Lexicon({"ab": 1, "abc*": 2, "c x": 3}, exceptions=["x ab"])
    text = f" {' '.join(words)} "
    patterns = {"ab": "(?<! x) ab ", "abc*": " abc", "c x": " c x "}
    expected = [
        term
        for term, pattern in patterns.items()
        for _ in re.findall(f"(?={pattern})", text)
    ]
    assert sorted(LexiconMatcher(lexicon).matches(words)) == sorted(expected)


def test_score_increases_with_term_weight_per_word(spark):
    lexicon = Lexicon({"bad": 1, "meh": 0.5}, threshold=0.1, length_prior=8)
    docs = documents(
        spark, [(1, "bad word"), (2, "meh word"), (3, "bad " + "word " * 31)]
    )
    scored = score_toxicity(docs, lexicon).select(
        "doc_id", "score", "predicted", "hits"
    )
    assert_rows(scored, [(1, 0.5, 1, 1), (2, 1 / 3, 0, 1), (3, 0.2, 0, 1)])


def test_preserves_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark):
    docs = documents(
        spark, [*edge_case_rows(), (1, random_text(50_000, seed=1) + " moron" * 1000)]
    )
    filtered = drop_toxic(docs)
    assert filtered.dtypes == docs.dtypes
    assert_rows(filtered.select("doc_id", "text"), edge_case_rows())
    assert get_physical_plan(filtered).count("ArrowEvalPython") == 1
    assert drop_toxic(documents(spark, []), Lexicon({})).isEmpty()


def test_fit_lexicon_learns_toxic_stem_but_not_cooccurring_words(spark):
    toxic_rows = [
        (n, f"{random_text(60, n)} {random_text(2, n + 900).replace('w', 'grumb')}")
        for n in range(30)
    ]
    near_duplicate_rows = [
        (n, f"{toxic_rows[0][1]} bystander {random_text(2, n)}")
        for n in range(100, 160)
    ]
    clean_rows = [(n, random_text(60, n)) for n in range(200, 500)]
    docs = documents(
        spark, [*toxic_rows, *near_duplicate_rows, *clean_rows, *edge_case_rows()]
    )
    labels = docs.select("doc_id", when(col("doc_id") < 9002, col("doc_id") < 200))
    lexicon = fit_lexicon(docs, labels.toDF("doc_id", "toxic"))
    unseen_rows = [
        (1, f"{random_text(60, 1001)} grumbly GRUMB5"),
        (2, random_text(60, 1002)),
        (3, "a bystander"),
    ]
    scored = score_toxicity(documents(spark, unseen_rows), lexicon)
    assert_rows(scored.select("doc_id", "predicted"), [(1, 1), (2, 0), (3, 0)])


def test_fit_lexicon_returns_seed_lexicon_without_labels(spark):
    labels = create_local_df(spark, [], "doc_id bigint, toxic int")
    assert fit_lexicon(documents(spark, edge_case_rows()), labels) == INSULTS


def test_query_meets_per_class_recall_on_held_out_labels(spark, extracts):
    scores = toxicity_scores(spark, extracts)
    held_out = scores.join(read_table(spark, extracts, "labels"), "doc_id").filter(
        "held_out"
    )
    recall_by_class = dict(
        held_out.groupBy("toxic").agg(expr("avg(int(predicted = toxic))")).collect()
    )
    assert recall_by_class[0] >= 0.97 and recall_by_class[1] >= 0.7
