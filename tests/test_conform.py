"""Test reshaping, selecting, casting and renaming columns, and the manifest that combines them."""

import pytest
from pyspark.errors import PySparkException

from perigee.manifest import ColumnSpec, TableSpec, load_manifest
from perigee.operators.conform import (
    FIRST_SEGMENT,
    LAST_SEGMENT,
    ColumnError,
    cast_columns,
    cast_failures,
    clean_table,
    keep_columns,
    ordered_select,
    rename_by_pattern,
)
from perigee.operators.nested import explode_records, flatten_structs
from perigee.session import create_local_df
from tests.compare import assert_rows


@pytest.fixture
def dotted(spark):
    return create_local_df(
        spark, [(" 07", "1.5", "n/a")], "id string, `a.b.c` string, `a.y` string"
    )


def test_flattens_nested_structs_to_dotted_paths(spark):
    nested_df = spark.sql("""
        SELECT 1 AS id, named_struct('b', named_struct('c.d', 2), 'list', array(3)) AS a
        UNION ALL SELECT 4, NULL""")
    flat_df = flatten_structs(nested_df)
    assert flat_df.columns == ["id", "a.b.c.d", "a.list"]
    assert_rows(flat_df, [(1, 2, [3]), (4, None, None)])
    assert flatten_structs(nested_df, whole=["a"]).columns == ["id", "a"]


def test_flatten_rejects_duplicate_column_names(spark):
    with pytest.raises(ColumnError):
        flatten_structs(spark.sql("SELECT named_struct('b', 1) AS a, 2 AS `a.b`"))


def test_explode_includes_parent_key_and_position(spark):
    parents = [(1, [{"n": 5}, {"n": 5}]), (2, []), (3, None)]
    df = create_local_df(spark, parents, "id int, items array<struct<n int>>")
    assert_rows(explode_records(df, "items", ["id"], "place"), [(1, 0, 5), (1, 1, 5)])


def test_keep_columns_uses_schema_order_and_ordered_select_uses_requested_order(dotted):
    assert keep_columns(dotted, ["a.y", "absent", "id"]).columns == ["id", "a.y"]
    assert ordered_select(dotted, ["a.y", "id"]).columns == ["a.y", "id"]
    with pytest.raises(ColumnError, match="absent"):
        ordered_select(dotted, ["id", "absent"])


def test_rename_by_pattern_shortens_names_and_rejects_collisions(dotted):
    assert rename_by_pattern(dotted, LAST_SEGMENT).columns == ["id", "c", "y"]
    assert rename_by_pattern(dotted.drop("a.y"), FIRST_SEGMENT).columns == ["id", "a"]
    with pytest.raises(ColumnError):
        rename_by_pattern(dotted, FIRST_SEGMENT)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("held", "misfit", "wanted"),
    [("int", 40000, "int16"), ("string", "x", "int"), ("string", "NaN", "double")],
)
def test_invalid_value_raises_in_strict_cast_and_is_null_in_lenient_cast(
    spark, session_conf, ansi, held, misfit, wanted
):
    session_conf({"spark.sql.ansi.enabled": ansi})
    df = create_local_df(spark, [(misfit,)], f"value {held}")
    assert_rows(cast_columns(df, {"value": wanted}, lenient=True), [(None,)])
    with pytest.raises(PySparkException, match=f"does not fit {wanted}: {misfit}"):
        cast_columns(df, {"value": wanted}).collect()


def test_strict_cast_preserves_nulls_and_other_columns(spark):
    df = create_local_df(
        spark, [("false", "x"), (None, "y")], "flag string, other string"
    )
    assert_rows(cast_columns(df, {"flag": "bool"}), [(False, "x"), (None, "y")])


def test_cast_failures_reports_each_invalid_value(dotted):
    failures_df = cast_failures(
        dotted, {"id": "identifier", "a.b.c": "int", "a.y": "double"}, ["id"]
    )
    assert_rows(
        failures_df, [(" 07", "a.b.c", "int", "1.5"), (" 07", "a.y", "double", "n/a")]
    )


def test_manifest_defines_column_order_types_and_names(dotted, tmp_path):
    (tmp_path / "manifest.toml").write_text("""
        [things]
        shorten_to = '[^.]+$'
        columns = [
            { name = "a.y", type = "float32", lenient = true },
            { name = "id", type = "identifier" },
        ]""")
    cleaned_df = clean_table(
        dotted, load_manifest(str(tmp_path / "manifest.toml"))["things"]
    )
    assert cleaned_df.dtypes == [("y", "float"), ("id", "bigint")]
    assert_rows(cleaned_df, [(None, 7)])


@pytest.mark.parametrize("names", [["id", "absent"], ["a.b.c", "a.y"]])
def test_clean_table_raises_on_missing_column_or_name_collision(dotted, names):
    with pytest.raises(ColumnError):
        clean_table(dotted, TableSpec(tuple(map(ColumnSpec, names)), FIRST_SEGMENT))
