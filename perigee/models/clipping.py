"""Sigma clipping: per-group mean and standard deviation after iterative outlier removal."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from perigee.columns import INSTANT, VELOCITY
from perigee.functions.instants import year_month
from perigee.operators.histogram import Cell, Histogram
from perigee.session import create_local_df
from perigee.sources.extracts import read_extract

_CLIP_RESULT_FIELDS = (
    "kept bigint, discarded bigint, rounds int, mean double, stddev double"
)
# Clipping bounds are inclusive. This tolerance stops rounding errors from dropping boundary values.
_LIMIT_TOLERANCE_FACTOR = 1 + 1e-12


class _ClipResult(NamedTuple):
    kept: int
    discarded: int
    rounds: int
    mean: float
    stddev: float


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Per group, clip values over `sigmas` standard deviations from the mean until convergence.

    Clipping runs on histogram cells, and cells that straddle a clipping bound are split for the
    next pass. Once no cell straddles a bound the result is exact. This takes only a few passes
    over the data, regardless of the number of clipping iterations.
    """
    if sigmas < 1:
        raise ValueError("With less than one deviation, every value could be discarded")
    histogram = Histogram(df, keys, value_col)
    while True:
        results = {
            group: _clip(cells, sigmas) for group, cells in histogram.cells.items()
        }
        cells_to_split = {
            group: cells for group, (_, cells) in results.items() if cells
        }
        if not cells_to_split:
            break
        histogram.split(cells_to_split)
    schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(_CLIP_RESULT_FIELDS)]
    )
    rows = [(*group, *result) for group, (result, _) in results.items()]
    return create_local_df(df.sparkSession, rows, schema)


def typical_velocities(facts: DataFrame) -> DataFrame:
    """Return the monthly mean and standard deviation of velocity after 3-sigma clipping."""
    clipped = sigma_clip(
        facts.withColumns(year_month(INSTANT)), ["year", "month"], VELOCITY
    )
    return clipped.withColumnsRenamed(
        {"mean": "mean_velocity", "stddev": "stddev_velocity"}
    )


def sigma_clipped_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped monthly velocity statistics for the stored approaches."""
    return typical_velocities(read_extract(spark, data_dir, "stored_approaches"))


def _clip(cells: Sequence[Cell], sigmas: float) -> tuple[_ClipResult, list[Cell]]:
    """Clip whole cells by their means. Return the result and the cells that straddle a bound."""
    low, high, count, mean, scatter = np.array(cells).T
    inliers = np.ones(len(cells), dtype=bool)
    straddles_bound = ~inliers
    iterations = 0
    while True:
        # Shifting by one of the values keeps the mean exact when all values are equal.
        origin = mean[inliers][0]
        centre = origin + np.average(mean[inliers] - origin, weights=count[inliers])
        squared_deviations = (
            scatter[inliers] + count[inliers] * (mean[inliers] - centre) ** 2
        )
        stddev = np.sqrt(squared_deviations.sum() / count[inliers].sum())
        threshold = sigmas * stddev * _LIMIT_TOLERANCE_FACTOR
        side_of_low, side_of_mean, side_of_high = (
            np.sign(values - centre) * (np.abs(values - centre) > threshold)
            for values in (low, mean, high)
        )
        straddles_bound |= inliers & (side_of_low != side_of_high)
        outliers = inliers & (side_of_mean != 0)
        if not outliers.any():
            break
        inliers &= ~outliers
        iterations += 1
    row_counts = int(count[inliers].sum()), int(count[~inliers].sum())
    result = _ClipResult(*row_counts, iterations, float(centre), float(stddev))
    return result, [cells[i] for i in np.flatnonzero(straddles_bound)]
