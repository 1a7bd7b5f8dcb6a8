"""Merge source rows into a target table using joins followed by a single safe write.

Rows are matched by `KeyMatch`, `ToleranceMatch`, or a custom condition (SQL string or Column) over
the aliases `src` and `tgt`. Spark uses its equality predicates as join keys and evaluates the rest
per row pair, so those keys should be selective. A condition with no equality is rejected.

Every merge creates the table if it is missing and is idempotent, so an interrupted load can be
rerun. A source that is read more than once is staged first, so the files selected for a rewrite
are consistent with the rows written.
"""

import operator
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from perigee.functions.instants import time_bucket
from perigee.functions.names import quoted
from perigee.operators.grouping import last_per_key
from perigee.operators.joins import join_aggregate
from perigee.session import staged
from perigee.sources.table import FILE_URI, Table


@dataclass(frozen=True)
class KeyMatch:
    """Match rows with equal values in `keys`.

    Set `same_partition` if the keys determine a row's partition. The merge then prunes the target
    scan to the partitions present in the source.
    """

    keys: Sequence[str]
    same_partition: bool = False


@dataclass(frozen=True)
class ToleranceMatch:
    """Match rows with equal `keys` whose timestamps differ by at most `tolerance`.

    Unlike the equivalent custom condition, this avoids comparing every pair of rows within a key.
    """

    keys: Sequence[str]
    instant: str
    tolerance: timedelta


MatchCondition = KeyMatch | ToleranceMatch | Column | str


class AmbiguousMergeError(ValueError):
    """Multiple source rows map to the same target row, with no ordering to choose between them."""


def find_unmatched(
    source: DataFrame, target: DataFrame, on: MatchCondition
) -> DataFrame:
    """Return the source rows with no match in the target. The source is not deduplicated."""
    if isinstance(on, ToleranceMatch):
        return _anti_join_with_tolerance(source, target, on)
    if isinstance(on, KeyMatch):
        target_keys_df = target.select(*map(quoted, on.keys)).distinct()
        return join_aggregate(source, target_keys_df, on.keys, "left_anti").select(
            *map(quoted, source.columns)
        )
    unmatched_df = source.alias("src").join(
        target.alias("tgt"), _to_condition(on), "left_anti"
    )
    plan = unmatched_df._jdf.queryExecution().sparkPlan().toString()
    if re.search(r"NestedLoopJoin \w+, LeftAnti", plan):
        raise ValueError(
            "Without an equality between src and tgt, all pairs would be compared"
        )
    return unmatched_df


def insert_new(
    table: Table, source: DataFrame, on: MatchCondition, among: Column | None = None
) -> list[str]:
    """Insert the source rows with no match in the table and return the URIs of the new files.

    `among` is a filter that all matching target rows must satisfy. Providing it avoids an extra
    pass over the source to determine which part of the table to scan.
    """
    if not table.exists():
        return table.append(source)
    if among is None and _supports_pruning(on):
        with staged(source) as staged_df:
            return insert_new(
                table, staged_df, on, _candidate_filter(table, staged_df, on)
            )
    target = table.read() if among is None else table.read().filter(among)
    return table.append(find_unmatched(source, target, on))


def upserted(
    source: DataFrame,
    target: DataFrame,
    on: KeyMatch | Column | str,
    only_if: Column | str | None = None,
    action_column: str | None = None,
) -> DataFrame:
    """Return the target with matched rows fully replaced and unmatched source rows inserted.

    Duplicate target rows are all updated and retained. `only_if` is an additional update
    condition. `action_column` names a target column that is set to `updated` or `inserted`.
    """
    inserts_df = _with_action(
        find_unmatched(source, target, on), action_column, "inserted"
    )
    return _apply_updates(
        source, target, _update_condition(on, only_if), action_column
    ).unionByName(inserts_df)


def upsert(
    table: Table,
    source: DataFrame,
    on: KeyMatch | Column | str,
    order_by: str | None = None,
    only_if: Column | str | None = None,
    action_column: str | None = None,
    source_keys: Sequence[str] = (),
) -> None:
    """Update matched rows and insert the rest, rewriting only files that contain changed rows.

    With a custom condition, `source_keys` must name the columns that identify a source row. The
    source is deduplicated to the last row per key by `order_by`; that column is not stored.
    Duplicate keys without `order_by`, or different keys matching the same target row, raise
    `AmbiguousMergeError` before any rows are written.
    """
    keys = on.keys if isinstance(on, KeyMatch) else source_keys
    if not keys:
        raise TypeError("An upsert under a free condition needs source_keys")
    if order_by is not None:
        source = last_per_key(source, keys, order_by).drop(order_by)
        if not table.exists():
            table.append(_with_action(source, action_column, "inserted"))
            return
    with staged(source) as staged_df:
        if order_by is None:
            _require_unique_matches(
                staged_df.select(*map(quoted, keys)).dropna(), "share a key"
            )
        incoming_df = _with_action(staged_df, action_column, "inserted")
        if not table.exists():
            table.append(incoming_df)
            return
        table.widen(incoming_df.schema)
        target = _read_candidates(table, staged_df, on)
        update_condition = _update_condition(on, only_if)
        matched_df = target.alias("tgt").join(staged_df.alias("src"), update_condition)
        inserts_df = find_unmatched(incoming_df, target, on)
        if not isinstance(on, KeyMatch):
            _require_unique_matches(
                matched_df.select("_file", "_row"), "match one stored row"
            )
        file_uris = _collect_file_uris(
            matched_df if action_column else matched_df.filter(_has_changes(staged_df)),
            "_file",
        )
        if file_uris:
            updated_df = _apply_updates(
                staged_df, table.read_files(file_uris), update_condition, action_column
            )
            table.rewrite(updated_df.unionByName(inserts_df), file_uris)
        elif not inserts_df.isEmpty():
            table.append(inserts_df)


def replace_matching(table: Table, source: DataFrame, on: KeyMatch) -> None:
    """For each key in the source, replace all target rows with the source rows."""
    if not table.exists():
        table.append(source)
        return
    with staged(source) as staged_df:
        replace_by_keys(table, staged_df, staged_df, on)


def replace_by_keys(
    table: Table, keys_df: DataFrame, source: DataFrame, on: KeyMatch
) -> None:
    """Replace all target rows matching `keys_df` with `source`, which is read only once."""
    partition_columns = table.definition().partition_by if on.same_partition else ()
    distinct_keys_df = keys_df.select(
        *map(quoted, sorted({*on.keys, *partition_columns}))
    ).distinct()
    table.widen(source.schema)
    matched_df = join_aggregate(
        _read_candidates(table, distinct_keys_df, on),
        distinct_keys_df,
        on.keys,
        "left_semi",
    )
    file_uris = _collect_file_uris(matched_df, "_file")
    table.rewrite(
        find_unmatched(table.read_files(file_uris), keys_df, on).unionByName(source),
        file_uris,
    )


def remove_where(table: Table, condition: Column) -> None:
    """Delete the rows matching `condition`, rewriting only the affected files."""
    if table.exists() and (
        file_uris := _collect_file_uris(table.read().filter(condition), FILE_URI)
    ):
        table.rewrite(
            table.read_files(file_uris).filter(~condition.eqNullSafe(True)), file_uris
        )


def replace_partitions(
    table: Table, source: DataFrame, partition_filter: Column
) -> None:
    """Overwrite the partitions selected by `partition_filter` with `source`."""
    file_uris = (
        _collect_file_uris(table.read().filter(partition_filter), FILE_URI)
        if table.exists()
        else []
    )
    table.rewrite(source, file_uris)


def build_partition_filter(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a filter that prunes a scan to the partitions present in `df`."""
    if not partition_by:
        return lit(True)
    partition_hash = xxhash64(*map(quoted, partition_by))
    return in_partitions(
        partition_by, [row[0] for row in df.select(partition_hash).distinct().collect()]
    )


def in_partitions(partition_by: Sequence[str], hashes: Iterable[int]) -> Column:
    """Build a filter for the partitions whose `xxhash64` of partition values is in `hashes`."""
    return xxhash64(*map(quoted, partition_by)).isin(sorted(set(hashes)))


def _update_condition(
    on: KeyMatch | Column | str, only_if: Column | str | None
) -> Column:
    return (
        _to_condition(on)
        if only_if is None
        else _to_condition(on) & _to_condition(only_if)
    )


def _apply_updates(
    source: DataFrame,
    target: DataFrame,
    update_condition: Column,
    action_column: str | None,
) -> DataFrame:
    def build_row_struct(alias: str) -> Column:
        return struct(*(f"{alias}.{quoted(name)}" for name in target.columns))

    updates_df = _with_action(source, action_column, "updated").withColumn(
        "_offered", lit(True)
    )
    joined_df = join_aggregate(
        target.alias("tgt"), updates_df.alias("src"), update_condition, "left"
    )
    merged_row = when(col("_offered"), build_row_struct("src")).otherwise(
        build_row_struct("tgt")
    )
    return joined_df.select(merged_row.alias("_row")).select("_row.*")


def _has_changes(source: DataFrame) -> Column:
    """Test if `src` differs from `tgt`. Always true for maps and variants (not comparable)."""
    if any("map<" in dtype or "variant" in dtype for _, dtype in source.dtypes):
        return lit(True)
    all_equal = " AND ".join(
        f"src.{name} <=> tgt.{name}" for name in map(quoted, source.columns)
    )
    return ~expr(all_equal)


def _with_action(df: DataFrame, action_column: str | None, action: str) -> DataFrame:
    return df.withColumn(action_column, lit(action)) if action_column else df


def _to_condition(on: KeyMatch | Column | str) -> Column:
    if isinstance(on, KeyMatch):
        predicates = [
            col(f"src.{quoted(key)}") == col(f"tgt.{quoted(key)}") for key in on.keys
        ]
        return reduce(operator.and_, predicates)
    return expr(on) if isinstance(on, str) else on


def _supports_pruning(on: MatchCondition) -> bool:
    return isinstance(on, ToleranceMatch) or (
        isinstance(on, KeyMatch) and on.same_partition
    )


def _candidate_filter(table: Table, source: DataFrame, on: MatchCondition) -> Column:
    """Build a pushdown filter that retains every target row that could match the source."""
    if not _supports_pruning(on):
        return lit(True)
    if isinstance(on, KeyMatch):
        return build_partition_filter(source, table.definition().partition_by)
    min_timestamp, max_timestamp = source.agg(
        F.min(on.instant), F.max(on.instant)
    ).first()
    if min_timestamp is None:
        return lit(False)
    time_range = [min_timestamp - on.tolerance, max_timestamp + on.tolerance]
    bounds = [lit(bound.isoformat()).cast("timestamp_ntz") for bound in time_range]
    return col(on.instant).between(*bounds)


def _read_candidates(table: Table, source: DataFrame, on: MatchCondition) -> DataFrame:
    """Read the target rows that could match, with their file URI (`_file`) and index (`_row`)."""
    metadata_columns = {"_file": col(FILE_URI), "_row": col("_metadata.row_index")}
    return (
        table.read()
        .filter(_candidate_filter(table, source, on))
        .withColumns(metadata_columns)
    )


def _collect_file_uris(df: DataFrame, uri_column: str) -> list[str]:
    """Collect distinct file URIs. The result is no larger than the scan's own file listing."""
    return df.select(uri_column).distinct().toArrow().column(0).to_pylist()


def _require_unique_matches(keys_df: DataFrame, reason: str) -> None:
    counts_df = keys_df.groupBy(*map(quoted, keys_df.columns)).agg(
        count("*").alias("source_rows")
    )
    if duplicate := counts_df.filter("source_rows > 1").first():
        raise AmbiguousMergeError(f"Several source rows {reason}: {duplicate.asDict()}")


def _anti_join_with_tolerance(
    source: DataFrame, target: DataFrame, on: ToleranceMatch
) -> DataFrame:
    """Anti-join on time buckets, comparing each source row with at most three target ranges.

    A bucket is twice as wide as the tolerance, so the tolerance intervals of its earliest and
    latest timestamps have no gap between them, and one range can represent all of its rows.
    """
    bucket_width = max(2 * on.tolerance, timedelta(microseconds=1))
    ranges_df = target.groupBy(
        *on.keys, time_bucket(on.instant, bucket_width).alias("_slot")
    ).agg(
        (F.min(on.instant) - lit(on.tolerance)).alias("_from"),
        (F.max(on.instant) + lit(on.tolerance)).alias("_to"),
    )
    buckets = sequence(
        time_bucket("_from", bucket_width), time_bucket("_to", bucket_width)
    )
    ranges_df = ranges_df.withColumn("_slot", explode(buckets)).alias("tgt")
    bucketed_df = source.withColumn(
        "_slot", time_bucket(on.instant, bucket_width)
    ).alias("src")
    in_range = col(f"src.{on.instant}").between(col("_from"), col("_to"))
    same_bucket = _to_condition(KeyMatch([*on.keys, "_slot"]))
    return bucketed_df.join(ranges_df, same_bucket & in_range, "left_anti").drop(
        "_slot"
    )
