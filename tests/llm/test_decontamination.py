"""Tests for spaced-seed contamination detection against a brute-force window comparison."""

import random
from itertools import combinations

import pytest

from perigee.llm.corpus import SCHEMAS, read_table
from perigee.llm.decontamination import (
    SpacedSeeds,
    detect_contamination,
    drop_contaminated,
)
from perigee.llm.queries import contaminated_documents
from perigee.session import create_local_df
from tests.compare import assert_rows
from tests.llm.samples import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = (
    "one two three four five six seven eight nine ten eleven twelve thirteen"
)


def make_benchmark_df(spark, items):
    return with_clashing_columns(create_local_df(spark, items, SCHEMAS["benchmark"]))


def substitute_words(positions):
    return " ".join(
        "other" if i in positions else word
        for i, word in enumerate(BENCHMARK_ITEM.split())
    )


def overlapping_positions(words, item):
    """Return the positions covered by 13-word windows with at least 11 matches, at any alignment."""
    covered = set()
    for shift in range(-len(item), len(words)):
        matches = [
            i
            for i, word in enumerate(item, shift)
            if i >= 0 and words[i : i + 1] == [word]
        ]
        for start in range(-12, len(words)):
            if (
                len(window_matches := [i for i in matches if start <= i < start + 13])
                >= 11
            ):
                covered.update(range(window_matches[0], window_matches[-1] + 1))
    return covered


def test_detects_up_to_two_substitutions_at_any_position_but_not_three(spark):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs = documents(
        spark,
        [
            (n, f"a b {substitute_words(positions)} c")
            for n, positions in enumerate(substitutions)
        ],
    )
    result = detect_contamination(
        docs, make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    ).select("doc_id", "contaminated")
    assert_rows(
        result, [(n, len(positions) <= 2) for n, positions in enumerate(substitutions)]
    )


def test_spans_match_brute_force_across_multiple_passes(spark):
    rng = random.Random(3)
    items = [rng.choices("abc", k=rng.randint(13, 20)) for _ in range(6)]
    texts = [rng.choices("abc", k=rng.randint(5, 80)) for _ in range(150)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    rows = detect_contamination(docs, benchmark, seeds_per_pass=70).collect()
    assert len(rows) == len(texts) and 10 < sum(row.contaminated for row in rows) < 140
    for row in rows:
        overlaps = [overlapping_positions(texts[row.doc_id], item) for item in items]
        positions = [i for span in row.spans for i in range(span.start, span.end)]
        assert positions == sorted(set().union(*overlaps)) and row.overlap_words == len(
            positions
        )
        assert row.item_ids == [
            item_id for item_id, overlap in enumerate(overlaps) if overlap
        ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    short_item = "Only eight words make up this whole item"
    items = [
        (None, BENCHMARK_ITEM),
        (2, None),
        (3, ""),
        (4, short_item),
        (4, short_item),
        (5, "too short"),
    ]
    contaminated_rows = [
        (
            1,
            f"{random_text(50_000, seed=7)} {BENCHMARK_ITEM.upper().replace(' ', ', ')}",
        ),
        (None, BENCHMARK_ITEM),
        (9101, f"{short_item}!"),
    ]
    clean_rows = [
        *edge_case_rows(),
        (2, "too short"),
        (3, short_item.replace("whole", "other")),
    ]
    docs = documents(spark, contaminated_rows + clean_rows)
    benchmark = make_benchmark_df(spark, items)
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.columns == docs.columns
    assert_rows(decontaminated.select("doc_id", "text"), clean_rows)
    expected_flags = [
        (row[0], row in contaminated_rows) for row in contaminated_rows + clean_rows
    ]
    assert_rows(
        detect_contamination(docs, benchmark).select("doc_id", "contaminated"),
        expected_flags,
    )


def test_handles_empty_tables(spark):
    assert detect_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


@pytest.mark.parametrize("masks", [("11111",), ("0111",), ("1x1",), ()])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError):
        SpacedSeeds(masks=masks)


def test_query_flags_all_verbatim_matches(spark, extracts):
    items = [row.text for row in read_table(spark, extracts, "benchmark").collect()]
    docs = read_table(spark, extracts, "documents").collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    rows = contaminated_documents(spark, extracts).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert len(rows) == len(docs) and verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) < 0.1 * len(docs)
