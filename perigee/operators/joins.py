"""Join helpers that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, last, lit, struct

from perigee.operators.conform import (
    ordered_select,
    require_columns,
    require_distinct_names,
)

BROADCAST_ROWS = 200_000
_NO_PARTITION_LIMIT = 2**31 - 1


def inner_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    select: Sequence[str] | None = None,
) -> DataFrame:
    """Inner join on same-named key columns, optionally projecting `select` in the given order.

    Non-key columns present on both sides get the suffixes `_x` and `_y`. Null keys never match.
    """
    keys = [on] if isinstance(on, str) else list(on)
    require_columns(left, keys)
    require_columns(right, keys)
    overlapping_cols = sorted((set(left.columns) & set(right.columns)) - set(keys))
    left = left.withColumnsRenamed({name: f"{name}_x" for name in overlapping_cols})
    right = right.withColumnsRenamed({name: f"{name}_y" for name in overlapping_cols})
    joined = left.join(right, keys)
    require_distinct_names(joined.columns)
    return ordered_select(joined, select) if select else joined


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle. An aggregate
    on the join key would run in the join's own stage and so pin the hot key to one task. The
    `coalesce` merges no partitions; it only hides the aggregate's partitioning from the planner.
    """
    condition = on if isinstance(on, Column) else list(on)
    return df.join(agg_df.coalesce(_NO_PARTITION_LIMIT), condition, how)


def broadcast_if_small(agg_df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Eagerly collect and broadcast a narrow aggregate, or return it unchanged if over `max_rows`.

    Spark estimates an aggregate's size from its input, so it would shuffle the other side of the
    join before discovering that the aggregate is small enough to broadcast.
    """
    head = agg_df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return agg_df
    return broadcast(agg_df.sparkSession.createDataFrame(head, agg_df.schema))


def versions_as_of(
    lookups: DataFrame, versions: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Return the latest version as of each distinct key and date in `lookups` (an as-of join).

    `versions` has one row per key and date; null dates sort first. The result has the version's
    other columns and its date as `version_date`, all null if no version exists yet. Both inputs
    are unioned into one timeline per key, which has at most two rows per date.
    """
    value_cols = [name for name in versions.columns if name not in (key, date_col)]
    version = struct(col(date_col).alias("version_date"), *value_cols).alias("_version")
    timeline = versions.select(
        key, date_col, lit(False).alias("_wanted"), version
    ).unionByName(
        lookups.select(key, date_col).distinct().withColumn("_wanted", lit(True)),
        allowMissingColumns=True,
    )
    window = Window.partitionBy(key).orderBy(date_col, "_wanted")
    filled = timeline.withColumn(
        "_version", last("_version", ignorenulls=True).over(window)
    )
    return filled.filter("_wanted").select(key, date_col, "_version.*")
