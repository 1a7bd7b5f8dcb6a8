"""Clustering and compaction: rewrite a table's file layout without changing its data."""

import math
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    rand,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from perigee.functions.instants import epoch_micros
from perigee.functions.names import quoted
from perigee.operators.conform import require_columns
from perigee.operators.histogram import with_bucket
from perigee.session import create_local_df
from perigee.sources.table import FILE_URI, Table

FILE_BYTES = 128 * 1024 * 1024
FILES_PER_REWRITE = 10_000

_CELLS_PER_FILE = 256
_SAMPLES_PER_CELL = 16
_MAX_RANK_BITS = 12


def with_z_value(
    df: DataFrame, columns: Sequence[str], bits: int, output_column: str
) -> DataFrame:
    """Add a Z-order value by bucketing each column into 2^bits ranks and interleaving their bits.

    Ranks are quantile-based, so outliers and differences in scale cannot make one column dominate.
    """
    dtypes, num_buckets = dict(df.dtypes), 1 << bits
    rank_columns = [f"_rank{i}" for i in range(len(columns))]
    numeric_exprs, ranked_df = {}, df
    for column, rank_column in zip(columns, rank_columns):
        if dtypes[column] in ("string", "binary"):
            ranked_df = ranked_df.withColumn(rank_column, _text_rank(df, column, bits))
        else:
            numeric_exprs[f"{rank_column}_value"] = _to_sortable_number(
                column, dtypes[column]
            )
    if numeric_exprs:
        probabilities = [n / num_buckets for n in range(1, num_buckets)]
        quantiles = df.withColumns(numeric_exprs).approxQuantile(
            list(numeric_exprs), probabilities, 0.5 / num_buckets
        )
        ranked_df = ranked_df.withColumns(numeric_exprs)
        for value_column, boundaries in zip(numeric_exprs, quantiles, strict=True):
            ranked_df = with_bucket(
                ranked_df, value_column, boundaries, value_column.removesuffix("_value")
            )
    interleaved = " | ".join(
        f"shiftleft(bigint(getbit({rank_column}, {bit})), {bit * len(rank_columns) + offset})"
        for bit in range(bits)
        for offset, rank_column in enumerate(rank_columns)
    )
    return ranked_df.withColumn(output_column, expr(interleaved)).drop(
        *numeric_exprs, *rank_columns
    )


def cluster_table(
    table: Table,
    columns: Sequence[str],
    min_files: int = 1,
    file_bytes: int = FILE_BYTES,
    where: Column | str | None = None,
) -> None:
    """Cluster a table's files by `columns`, using Z-ordering if there is more than one column.

    Range filters on any of these columns can then skip most files using Parquet statistics. If
    `where` is given (usually a partition filter), only files with matching rows are rewritten.
    """
    df, files_df = table.read(), table.files()
    require_columns(df, columns)
    if where is not None:
        required = df.filter(where).select(col(FILE_URI).alias("uri")).distinct()
        files_df = files_df.join(required, "uri", "left_semi")
    input_uris, file_sizes = (
        files_df.select("uri", "bytes").toArrow().to_pydict().values()
    )
    if not input_uris:
        return
    output_columns = df.columns
    df = table.read_files(input_uris)
    num_files = max(min_files, math.ceil(sum(file_sizes) / file_bytes))
    # Break ties on a hash of the file URI and row index, so identical rows are spread across
    # tasks and the assignment stays deterministic when a task is retried.
    df = df.withColumn("_tie", xxhash64(FILE_URI, "_metadata.row_index"))
    sort_columns = [*columns, "_tie"]
    if len(columns) > 1:
        required = math.ceil(math.log2(num_files * _CELLS_PER_FILE) / len(columns))
        df = with_z_value(
            df, columns, min(required, _MAX_RANK_BITS, 63 // len(columns)), "_z"
        )
        sort_columns = ["_z", *sort_columns]
    sort_columns = [
        quoted(name) for name in (*table.definition().partition_by, *sort_columns)
    ]
    clustered_df = df.repartitionByRange(num_files, *sort_columns).sortWithinPartitions(
        *sort_columns
    )
    table.rewrite(
        clustered_df.select(*map(quoted, output_columns)), input_uris, arranged=True
    )


def compact_table(
    table: Table,
    file_bytes: int = FILE_BYTES,
    files_per_rewrite: int = FILES_PER_REWRITE,
) -> None:
    """Compact each partition's small files into files of about `file_bytes`.

    Files of at least half that size, and small files with nothing to merge with, are not read.
    Each commit covers about `files_per_rewrite` files, so an interruption loses little work.
    """
    small_files_df = _merge_groups(table.files(), file_bytes).sortWithinPartitions(
        "folder", "group"
    )
    pending_files = []
    for _, group_files in groupby(
        small_files_df.toLocalIterator(), key=itemgetter("folder", "group")
    ):
        pending_files += group_files
        if len(pending_files) >= files_per_rewrite:
            _merge_files(table, pending_files, file_bytes)
            pending_files = []
    if pending_files:
        _merge_files(table, pending_files, file_bytes)


def _merge_files(table: Table, files: Sequence[Row], file_bytes: int) -> None:
    schema, partition_by, cluster_by = table.definition()
    # Read partition values as strings to preserve the exact partition directory names.
    fields = [
        StructField(f.name, StringType()) if f.name in partition_by else f
        for f in schema
    ]
    input_uris = [file.uri for file in files]
    df = table.read_files(input_uris, StructType(fields))

    # A task writes one file per directory, so groups in the same directory need different tasks.
    groups = sorted({(file.folder, file.group) for file in files})
    num_tasks = max(
        min(len(groups), table.spark.sparkContext.defaultParallelism),
        math.ceil(sum(file.bytes for file in files) / file_bytes),
        max(group for _, group in groups) + 1,
    )
    task_by_group = {group: index % num_tasks for index, group in enumerate(groups)}
    assignments = [(file.uri, task_by_group[file.folder, file.group]) for file in files]
    assigned_df = df.withColumn("_file", col(FILE_URI)).join(
        create_local_df(table.spark, assignments, "_file string, _task int"),
        "_file",
        "left",
    )
    compacted_df = assigned_df.repartitionById(num_tasks, "_task").drop(
        "_file", "_task"
    )
    if partition_by or cluster_by:
        compacted_df = compacted_df.sortWithinPartitions(
            *map(quoted, partition_by + cluster_by)
        )
    table.rewrite(compacted_df, input_uris, arranged=True)


def _merge_groups(files_df: DataFrame, file_bytes: int) -> DataFrame:
    """Group each directory's small files for compaction, in write order to keep batch locality."""
    small_files_df = files_df.filter(col("bytes") < file_bytes / 2)
    small_files_df = small_files_df.withColumn(
        "folder", regexp_replace("uri", "/[^/]*$", "")
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("folder").orderBy("modified", "uri")
    )
    grouped_df = small_files_df.withColumn(
        "group", floor((cumulative_bytes - col("bytes")) / file_bytes)
    )
    file_count = count("*").over(Window.partitionBy("folder", "group"))
    mergeable_df = grouped_df.withColumn("members", file_count).filter("members > 1")
    return mergeable_df.select("uri", "bytes", "folder", "group")


def _to_sortable_number(column_name: str, dtype: str) -> Column:
    """Convert a column to a double that is monotonically non-decreasing in the original value."""
    column = col(quoted(column_name))
    if dtype in ("date", "timestamp_ntz"):
        column = epoch_micros(column.cast("timestamp_ntz"))
    return column.cast("double")


def _text_rank(df: DataFrame, column_name: str, bits: int) -> Column:
    """Count the `2 ** bits - 1` sampled quantiles at or below each full string; 0 for null."""
    value = col(quoted(column_name)).cast("binary")
    num_buckets = 1 << bits
    sample_df = df.filter(value.isNotNull()).select(value).orderBy(rand(0))
    samples = sorted(
        sample_df.limit(num_buckets * _SAMPLES_PER_CELL).toArrow().column(0).to_pylist()
    )
    if not samples:
        return lit(0)
    boundaries = lit(
        [samples[bucket * len(samples) // num_buckets] for bucket in range(num_buckets)]
    )

    def bisect(rank: Column, step: Column) -> Column:
        return when(value >= get(boundaries, rank + step), rank + step).otherwise(rank)

    return aggregate(lit([1 << bit for bit in reversed(range(bits))]), lit(0), bisect)
