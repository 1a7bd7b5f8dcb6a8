"""An adaptive histogram with exact moments per cell (bin).

Iterative statistics normally scan the data once per iteration. Running them on the cells instead
needs no scan, and Spark jobs are only required to split the few cells that are too coarse.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    get,
    lit,
    var_pop,
    width_bucket,
    zeroifnull,
)
from pyspark.sql.types import StructType

from perigee.operators.joins import broadcast_if_small
from perigee.session import create_local_df

Group = tuple

# Approximate upper bound on the cells collected per pass, regardless of the row count.
_CELLS_PER_PASS = 100_000
_MIN_SPLITS = 4
_MAX_SPLITS = 256
_SPAN_FIELDS = "_low double, _high double"


def with_bucket(
    df: DataFrame, value: str, splits: Sequence[float], output_col: str
) -> DataFrame:
    """Add `output_col`: the number of ascending `splits` at or below `value`, or 0 for null."""
    edges = sorted({-math.inf, 0.0, *map(float, splits), math.inf})
    bucketizer = Bucketizer(
        splits=edges, inputCol=value, outputCol=output_col, handleInvalid="keep"
    )
    # Bucketizer needs at least three distinct edges, so its indexes are mapped back to `splits`.
    bucket_lookup = expr(
        f"array({', '.join(str(bisect_right(splits, edge)) for edge in edges)})"
    )
    bucket = zeroifnull(get(bucket_lookup, col(output_col).cast("int")))
    return bucketizer.transform(df).withColumn(output_col, bucket)


class Cell(NamedTuple):
    """A bin of values from `low` to `high`. `scatter` is their sum of squared deviations."""

    low: float
    high: float
    count: int
    mean: float
    scatter: float


class Histogram:
    """A per-group histogram whose sorted `cells` cover all of the group's non-null values.

    Each group starts as one cell. Group keys must be non-null and low-cardinality, such as months.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], value: str):
        self._groups = list(keys)
        self._values = df.select(*keys, col(value).alias("_value")).dropna(
            subset="_value"
        )
        self.cells = self._summarise(self._values, [])

    def split(self, coarse_cells: Mapping[Group, Sequence[Cell]]) -> None:
        """Split the given cells into narrower ones. Each must have more than one distinct value."""
        ranges = [
            (*group, c.low, c.high)
            for group, cells in coarse_cells.items()
            for c in cells
        ]
        num_buckets = min(max(_CELLS_PER_PASS // len(ranges), _MIN_SPLITS), _MAX_SPLITS)
        schema = StructType(
            [*self._values.schema.fields[:-1], *StructType.fromDDL(_SPAN_FIELDS)]
        )
        bounds = create_local_df(self._values.sparkSession, ranges, schema)
        # Simple predicates are pushed down to the scan, which skips the files of finished groups.
        *group_values, lows, highs = zip(*ranges)
        filtered = self._values.filter(col("_value").between(min(lows), max(highs)))
        for name, pending_values in zip(self._groups, group_values):
            filtered = filtered.filter(col(name).isin(sorted(set(pending_values))))
        filtered = filtered.join(broadcast_if_small(bounds), self._groups)
        bucketed = filtered.filter("_value BETWEEN _low AND _high").withColumn(
            "_part", width_bucket("_value", "_low", "_high", lit(num_buckets))
        )
        for group, refined in self._summarise(bucketed, ["_low", "_part"]).items():
            self.cells[group] = sorted(
                {*self.cells[group]}.difference(coarse_cells[group]).union(refined)
            )

    def _summarise(
        self, df: DataFrame, cell_keys: Sequence[str]
    ) -> dict[Group, list[Cell]]:
        moments = df.groupBy(*self._groups, *cell_keys).agg(
            F.min("_value"),
            F.max("_value"),
            F.count("*"),
            avg("_value"),
            var_pop("_value") * F.count("*"),
        )
        cells = defaultdict(list)
        for *group, low, high, count, mean, scatter in moments.drop(
            *cell_keys
        ).collect():
            # Clamp the mean, since floating-point rounding can push it just outside the cell.
            cells[tuple(group)].append(
                Cell(low, high, count, min(max(mean, low), high), scatter)
            )
        return {group: sorted(group_cells) for group, group_cells in cells.items()}
