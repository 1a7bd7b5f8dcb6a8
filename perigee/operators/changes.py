"""Change detection between table snapshots, and SCD Type 2 versioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from perigee.functions.names import quoted


def compare_by_key(
    source: DataFrame, target: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Classify each source row by its upsert action. Both sides must have one row per key.

    Adds `action` (`inserted`, `updated` or `unchanged`), the names of the `changed` columns, and
    the target's values as the struct `old`. Value comparisons are null-safe.
    """
    existing = target.select(
        *map(quoted, keys), struct(*map(quoted, columns)).alias("old")
    )
    old = col("old")
    changed_cols = [
        when(~col(quoted(name)).eqNullSafe(old[name]), name) for name in columns
    ]
    action = when(old.isNull(), "inserted").when(array_size("changed") > 0, "updated")
    return (
        source.join(existing, list(keys), "left")
        .withColumn(
            "changed", when(old.isNotNull(), array_compact(array(*changed_cols)))
        )
        .withColumn("action", action.otherwise("unchanged"))
    )


def build_scd2_versions(
    snapshots: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build numbered SCD Type 2 versions per key, with a new one whenever a tracked column changes.

    `snapshots` has one row per key and date, which bounds the window size. A version is valid from
    `valid_from` (inclusive) to `valid_to` (exclusive), which is null for the current version.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    values = struct(*map(quoted, tracked_cols))
    flagged = snapshots.withColumn("_same", values.eqNullSafe(lag(values).over(window)))
    return flagged.filter(~col("_same")).select(
        key,
        row_number().over(window).alias("version"),
        col(date_col).alias("valid_from"),
        lead(date_col).over(window).alias("valid_to"),
        *map(quoted, tracked_cols),
    )
