"""Tests for merge operators, including comparisons with brute-force Python implementations."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from perigee.operators.merge import (
    AmbiguousMergeError,
    KeyMatch,
    ToleranceMatch,
    insert_new,
    replace_by_keys,
    replace_matching,
    replace_partitions,
    find_unmatched,
    upsert,
    upserted,
)
from perigee.session import create_local_df
from perigee.sources.table import Table
from tests.compare import assert_rows

SCHEMA = "key int, value string"
BY_KEY = KeyMatch(["key"])
MERGE_CONDITIONS = [BY_KEY, "tgt.key = src.key"]

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
values = st.sampled_from(["a", "b", None])


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


@few_examples
@given(
    source=st.dictionaries(st.integers(0, 4) | st.none(), values),
    target=st.lists(st.tuples(st.integers(0, 4) | st.none(), values), max_size=8),
)
def test_upserted_matches_python_reference(spark, source, target):
    matched_keys = {key for key, _ in target if key is not None} & set(source)
    expected = [
        (key, source[key] if key in matched_keys else value) for key, value in target
    ]
    expected += [
        (key, value) for key, value in source.items() if key not in matched_keys
    ]
    dfs = create_local_df(spark, source.items(), SCHEMA), create_local_df(
        spark, target, SCHEMA
    )
    assert_rows(upserted(*dfs, BY_KEY), expected)


@few_examples
@given(
    target_ms=st.lists(st.integers(-40, 40), max_size=8), tolerance=st.integers(0, 7)
)
def test_tolerance_match_agrees_with_pairwise_comparison(spark, target_ms, tolerance):
    def make_rows(keys: list[int], millis) -> list[tuple]:
        return [
            (k, datetime(1970, 1, 1) + timedelta(milliseconds=m))
            for k in keys
            for m in millis
        ]

    source_ms = range(-50, 50)
    schema = "key int, at timestamp_ntz"
    source_df = create_local_df(spark, make_rows([1, 2], source_ms), schema)
    target_df = create_local_df(spark, make_rows([1], target_ms), schema)
    unmatched_ms = [
        m for m in source_ms if all(abs(m - other) > tolerance for other in target_ms)
    ]
    unmatched_df = find_unmatched(
        source_df,
        target_df,
        ToleranceMatch(["key"], "at", timedelta(milliseconds=tolerance)),
    )
    assert_rows(unmatched_df, make_rows([1], unmatched_ms) + make_rows([2], source_ms))


@pytest.mark.parametrize("on", MERGE_CONDITIONS)
def test_insert_creates_table_preserves_matched_rows_and_is_idempotent(
    spark, table, on
):
    insert_new(table, create_local_df(spark, [(1, "first")], SCHEMA), on)
    source_df = create_local_df(
        spark, [(1, "second"), (2, "twin"), (2, "twin")], SCHEMA
    )
    assert_rows(
        table.read_files(insert_new(table, source_df, on)), [(2, "twin"), (2, "twin")]
    )
    assert_rows(table.read_files(insert_new(table, source_df, on)), [])
    assert_rows(table.read(), [(1, "first"), (2, "twin"), (2, "twin")])


@pytest.mark.parametrize("on", MERGE_CONDITIONS)
def test_upsert_replaces_whole_rows_deletes_nothing_and_is_idempotent(spark, table, on):
    upsert(
        table,
        create_local_df(spark, [(1, "kept"), (2, "old")], SCHEMA),
        on,
        source_keys=["key"],
    )
    for _ in range(2):
        upsert(
            table,
            create_local_df(spark, [(2, None), (3, "new")], SCHEMA),
            on,
            source_keys=["key"],
        )
        assert_rows(table.read(), [(1, "kept"), (2, None), (3, "new")])
    files_before = table.read().inputFiles()
    for unchanged_rows in ([], [(2, None), (3, "new")]):
        upsert(
            table,
            create_local_df(spark, unchanged_rows, SCHEMA),
            on,
            source_keys=["key"],
        )
        assert table.read().inputFiles() == files_before


@pytest.mark.parametrize("on", MERGE_CONDITIONS)
@pytest.mark.parametrize("key", [1, 2], ids=["stored key", "new key"])
def test_upsert_rejects_duplicate_keys_without_order_by(spark, table, on, key):
    source_df = create_local_df(spark, [(key, "a"), (key, "b"), (3, "c")], SCHEMA)
    with pytest.raises(AmbiguousMergeError):
        upsert(table, source_df, on, source_keys=["key"])
    assert not table.exists()
    table.save(create_local_df(spark, [(1, "old")], SCHEMA))
    with pytest.raises(AmbiguousMergeError):
        upsert(table, source_df, on, source_keys=["key"])
    assert_rows(table.read(), [(1, "old")])


def test_sql_condition_requires_source_keys_equality_and_unambiguous_matches(
    spark, table
):
    table.save(create_local_df(spark, [(1, "old")], SCHEMA))
    source_df = create_local_df(spark, [(11, "a"), (21, "b")], SCHEMA)
    with pytest.raises(TypeError, match="source_keys"):
        upsert(table, source_df, "src.key = tgt.key")
    with pytest.raises(ValueError, match="equality"):
        insert_new(
            table, table.read().withColumn("value", lit("a")), "src.key > tgt.key"
        )
    with pytest.raises(AmbiguousMergeError):
        upsert(table, source_df, "src.key % 10 = tgt.key", source_keys=["key"])
    assert_rows(table.read(), [(1, "old")])


def test_upsert_rewrites_only_files_with_changed_rows(spark, tmp_path, session_conf):
    session_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    target_df = spark.range(800).selectExpr(
        "int(id * 7 % 800) AS key", "'old' AS value"
    )
    table = Table(spark, str(tmp_path / "table"), cluster_by=["key"])
    table.save(target_df)
    files_before = set(table.read().inputFiles())
    source_df = target_df.withColumn(
        "value", when(col("key") < 20, "new").otherwise("old")
    )
    upsert(table, source_df, BY_KEY)
    assert (
        len(files_before) == 8
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert_rows(table.read(), source_df.collect())


def test_ordered_upsert_applies_latest_row_only_if_condition_holds(spark, table):
    table.save(create_local_df(spark, [(1, "m"), (2, "m")], SCHEMA))
    source_df = create_local_df(
        spark, [(1, "z", 1), (1, "y", 2), (2, "a", 1)], f"{SCHEMA}, came int"
    )
    upsert(
        table,
        source_df,
        BY_KEY,
        order_by="came",
        only_if=col("src.value") > col("tgt.value"),
    )
    assert_rows(table.read(), [(1, "y"), (2, "m")])


@pytest.mark.parametrize("merge", [upsert, replace_matching])
def test_files_without_matching_rows_are_not_rewritten(spark, tmp_path, merge):
    schema = f"{SCHEMA}, part int"
    table = Table(spark, str(tmp_path / "table"), partition_by=["part"])
    table.append(create_local_df(spark, [(1, "a", 0), (11, "a", 1)], schema))
    untouched_files = set(table.read().inputFiles())
    table.append(create_local_df(spark, [(12, "a", 1), (13, "a", 1)], schema))
    source_df = create_local_df(spark, [(12, "b", 1), (21, "b", 2)], schema)
    merge(table, source_df, KeyMatch(["key"], same_partition=True))
    assert untouched_files < set(table.read().inputFiles())
    assert_rows(
        table.read(),
        [(1, "a", 0), (11, "a", 1), (12, "b", 1), (13, "a", 1), (21, "b", 2)],
    )


def test_insert_prunes_partitions_absent_from_source(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), partition_by=["key"])
    table.save(create_local_df(spark, [(1, "a"), (2, "a")], SCHEMA))
    for file in tmp_path.glob("table/key=1/*.parquet"):
        # Deliberately corrupted: reading this file would fail the merge.
        file.write_text("not Parquet")
    source_df = create_local_df(spark, [(2, "a"), (2, "b")], SCHEMA)
    added_files = insert_new(
        table, source_df, KeyMatch(["key", "value"], same_partition=True)
    )
    assert_rows(table.read_files(added_files), [(2, "b")])


def test_replace_matching_replaces_all_rows_for_a_key(spark, table):
    table.save(create_local_df(spark, [(1, "a"), (1, "b"), (1, "c"), (2, "a")], SCHEMA))
    replace_matching(
        table, create_local_df(spark, [(1, "x"), (1, "y")], SCHEMA), BY_KEY
    )
    assert_rows(table.read(), [(1, "x"), (1, "y"), (2, "a")])


def test_replace_by_keys_deletes_keys_without_replacement_rows(spark, table):
    table.save(create_local_df(spark, [(1, "a"), (2, "a"), (3, "a")], SCHEMA))
    keys_df = create_local_df(spark, [(1,), (2,)], "key int")
    replace_by_keys(table, keys_df, create_local_df(spark, [(1, "x")], SCHEMA), BY_KEY)
    assert_rows(table.read(), [(1, "x"), (3, "a")])


def test_replace_partitions_creates_table_and_preserves_other_partitions(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "table"), partition_by=["key"])
    predicate = col("key").isin(1, 2)
    replace_partitions(
        table, create_local_df(spark, [(1, "a"), (2, "a"), (3, "a")], SCHEMA), predicate
    )
    replace_partitions(table, create_local_df(spark, [(1, "x")], SCHEMA), predicate)
    assert_rows(table.read(), [(1, "x"), (3, "a")])
