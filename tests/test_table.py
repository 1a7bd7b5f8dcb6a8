"""Tests for table save modes, schema enforcement, and failed or interrupted writes."""

from contextlib import suppress
from datetime import UTC, datetime
from pathlib import Path
from threading import Barrier, BrokenBarrierError

import pytest
from pyspark.sql.functions import lit, raise_error

from perigee.operators.layout import compact_table
from perigee.session import run_concurrently, create_local_df
from perigee.sources.files import FileSystem
from perigee.sources.table import (
    ForeignTableError,
    Table,
    TableExistsError,
    TableNotFoundError,
)
from tests.compare import assert_rows

SCHEMA = "part smallint, `a.b` string"
OLD_ROWS = [(1, "old"), (2, "old"), (2, "old")]
NEW_ROWS = [(2, "new"), (3, None)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table"), partition_by=["part"])
    table.save(create_local_df(spark, OLD_ROWS, SCHEMA))
    return table


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("overwrite", NEW_ROWS), ("append", OLD_ROWS + NEW_ROWS), ("ignore", OLD_ROWS)],
)
def test_save_modes(spark, table, mode, expected):
    table.save(create_local_df(spark, NEW_ROWS, SCHEMA), mode)
    assert_rows(table.read(), expected)


def test_error_mode_raises_even_if_existing_table_is_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), partition_by=["part"])
    with pytest.raises(TableNotFoundError):
        table.read()
    table.save(create_local_df(spark, [], SCHEMA), "error")
    with pytest.raises(TableExistsError):
        table.save(create_local_df(spark, NEW_ROWS, SCHEMA), "error")
    assert_rows(table.read(), [])


def test_reopened_table_preserves_schema_and_partitioning(spark, table):
    reopened = Table(spark, table.path)
    assert reopened.read().dtypes == [("part", "smallint"), ("a.b", "string")]
    assert reopened.definition().partition_by == ("part",)


def test_overwrite_writes_plain_parquet_and_retains_replaced_data(spark, table):
    table.save(table.read().withColumn("a.b", lit("changed")).filter("part = 1"))
    assert_rows(spark.read.parquet(table.path), [("changed", 1)])
    (replaced_path,) = table.leftovers(datetime.now(UTC))
    assert_rows(spark.read.parquet(replaced_path).select("part", "`a.b`"), OLD_ROWS)


@pytest.mark.parametrize(
    "schema", ["part smallint", f"{SCHEMA}, extra int", "part smallint, `a.b` int"]
)
def test_append_rejects_schema_mismatch_by_default(spark, table, schema):
    with pytest.raises(ValueError, match="differ"):
        table.append(create_local_df(spark, [], schema))


def test_schema_evolution_adds_columns_without_rewriting_files(spark, table):
    evolving_table = Table(spark, table.path, may_widen=True)
    original_files = set(table.read().inputFiles())
    for invalid_schema in (f"{SCHEMA}, `A.B` int", "part smallint, extra int"):
        with pytest.raises(ValueError):
            evolving_table.append(create_local_df(spark, [], invalid_schema))
    assert_rows(table.read(), OLD_ROWS)
    evolving_table.append(
        create_local_df(spark, [(5, 1, "new")], f"extra int, {SCHEMA}")
    )
    assert_rows(table.read(), [*((*row, None) for row in OLD_ROWS), (1, "new", 5)])
    assert original_files < set(table.read().inputFiles())


@pytest.mark.parametrize("name", ["table", "not yet created"])
def test_concurrent_appends_to_same_new_partition_both_commit(
    spark, table, tmp_path, monkeypatch, name
):
    swap_barrier = Barrier(2, timeout=120)
    original_swap = Table._swap

    def swap_after_barrier(*args) -> None:
        if not swap_barrier.broken:
            with suppress(BrokenBarrierError):
                swap_barrier.wait()
            swap_barrier.abort()
        original_swap(*args)

    def append(value: str) -> None:
        writer_table = Table(spark, str(tmp_path / name), partition_by=["part"])
        writer_table.append(create_local_df(spark, [(9, value)], SCHEMA))

    monkeypatch.setattr(Table, "_swap", swap_after_barrier)
    run_concurrently(spark, lambda: append("one"), lambda: append("other"))
    appended_df = Table(spark, str(tmp_path / name)).read().filter("part = 9")
    assert_rows(appended_df, [(9, "one"), (9, "other")])


def test_rejects_reads_and_writes_on_directory_with_foreign_transaction_log(
    spark, tmp_path
):
    spark.range(4, numPartitions=2).write.parquet(str(tmp_path / "foreign"))
    (tmp_path / "foreign" / "_delta_log").mkdir()
    foreign_table = Table(spark, str(tmp_path / "foreign"))
    for operation in (
        Table.read,
        compact_table,
        lambda table: table.save(spark.range(1)),
    ):
        with pytest.raises(ForeignTableError):
            operation(foreign_table)


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "a.b", raise_error("planned failure").cast("string")
    )
    with pytest.raises(Exception, match="planned failure"):
        table.save(failing_df)
    assert_rows(table.read(), OLD_ROWS)


@pytest.mark.parametrize("moves_before_stop", range(5))
def test_overwrite_is_atomic_when_interrupted_at_any_move(
    spark, table, monkeypatch, moves_before_stop
):
    original_move = FileSystem.move
    remaining_moves = iter(range(moves_before_stop))

    def move_or_interrupt(self, source: str, destination: str) -> None:
        if next(remaining_moves, None) is None:
            raise KeyboardInterrupt
        original_move(self, source, destination)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileSystem, "move", move_or_interrupt)
        table.save(create_local_df(spark, NEW_ROWS, SCHEMA))

    reopened = Table(spark, table.path)
    assert_rows(reopened.read(), NEW_ROWS if moves_before_stop else OLD_ROWS)
    reopened.save(create_local_df(spark, OLD_ROWS[:1], SCHEMA))
    assert_rows(reopened.read(), OLD_ROWS[:1])


def test_reader_can_complete_swap_while_write_is_in_progress(spark, table, monkeypatch):
    original_write_text = FileSystem.write_text

    def write_text_then_read_table(self, path: str, text: str) -> None:
        original_write_text(self, path, text)
        assert_rows(Table(spark, table.path).read(), OLD_ROWS + NEW_ROWS)

    monkeypatch.setattr(FileSystem, "write_text", write_text_then_read_table)
    assert_rows(
        table.read_files(table.append(create_local_df(spark, NEW_ROWS, SCHEMA))),
        NEW_ROWS,
    )
    assert_rows(table.read(), OLD_ROWS + NEW_ROWS)


def test_supports_special_characters_in_paths_and_partition_values(spark, tmp_path):
    rows = [("a b/c=%20:é#?+", 1), (None, 2)]
    table = Table(spark, str(tmp_path / "a table+%41"), partition_by=["part"])
    table.save(create_local_df(spark, rows, "part string, n int"))
    table.save(table.read())
    table.append(table.read())
    compact_table(table)
    assert_rows(table.read(), rows * 2)
    assert len(list(Path(tmp_path).glob("*/part=*/*.parquet"))) == 2
