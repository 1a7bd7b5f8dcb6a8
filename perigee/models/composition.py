"""Composition classes: asteroids clustered by albedo, with class breaks fitted to the data.

In one dimension, optimal k-means clusters are contiguous ranges of the sorted values. Dynamic
programming finds them without k-means' sensitivity to initialisation (Fisher, 1958).
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, width_bucket

from perigee.columns import DIAMETER, ID, MAGNITUDE
from perigee.functions.measures import log_albedo, size_and_albedo
from perigee.operators.histogram import Cell, Histogram, with_bucket
from perigee.sources.extracts import read_extract

# Classes consist of whole cells. Once the within-cell scatter is below this fraction of the
# within-class scatter, no other breaks could reduce the latter by more than 7%.
_WITHIN_CELL_SCATTER_TOLERANCE = 0.001
_CELLS_SPLIT_PER_PASS = 8
_DECADES = 9


def classify_by_albedo(asteroids: DataFrame, classes: int = 3) -> DataFrame:
    """Cluster asteroids with a known albedo on a log scale, numbering the classes darkest first.

    `class_albedo` is the geometric mean of a class. Too few distinct albedos yield fewer classes.
    """
    albedo_df = (
        asteroids.withColumns(size_and_albedo())
        .withColumn("log_albedo", log_albedo(DIAMETER, MAGNITUDE))
        .dropna(subset="log_albedo")
    )
    decade = width_bucket(
        "log_albedo", lit(-_DECADES), lit(_DECADES), lit(2 * _DECADES)
    )
    histogram = Histogram(
        albedo_df.withColumn("decade", decade), ["decade"], "log_albedo"
    )
    clusters = _fit_classes(histogram, classes)

    centroids = lit([c.mean for c in clusters]).cast("array<double>")
    return with_bucket(
        albedo_df, "log_albedo", [c.low for c in clusters[1:]], "place"
    ).select(
        ID,
        "albedo",
        (col("place") + 1).alias("composition_class"),
        F.pow(10.0, get(centroids, "place")).alias("class_albedo"),
    )


def albedo_composition_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored asteroids into three composition classes."""
    return classify_by_albedo(read_extract(spark, data_dir, "stored_asteroids"))


def _fit_classes(histogram: Histogram, classes: int) -> list[Cell]:
    """Fit the classes, splitting the highest-scatter cells until the breaks are near-optimal."""
    while True:
        cell_groups = {
            cell: group for group, cells in histogram.cells.items() for cell in cells
        }
        cells = sorted(cell_groups)
        clusters = [
            _merge_cells(cells[a:b])
            for a, b in pairwise(_find_optimal_breaks(cells, classes))
        ]
        splittable = sorted(
            (c for c in cells if c.low < c.high), key=lambda c: c.scatter, reverse=True
        )
        cell_scatter = sum(c.scatter for c in splittable)
        class_scatter = sum(c.scatter for c in clusters)
        if (
            not splittable
            or cell_scatter < _WITHIN_CELL_SCATTER_TOLERANCE * class_scatter
        ):
            return clusters
        to_split = splittable[:_CELLS_SPLIT_PER_PASS]
        histogram.split(
            {g: [c for c in to_split if cell_groups[c] == g] for g in histogram.cells}
        )


def _find_optimal_breaks(cells: Sequence[Cell], classes: int) -> list[int]:
    """Return the break indexes in sorted `cells` that minimise scatter, including both ends."""
    if len(cells) <= classes:
        return list(range(len(cells) + 1))
    _, _, count, mean, _ = np.array(cells).T

    def compute_segment_costs(end: int) -> np.ndarray:
        """Return the between-cell scatter of `cells[i:end]` for each start index `i`."""
        weights = count[:end][::-1]
        offsets = mean[:end][::-1] - mean[end - 1]
        sums = np.cumsum(weights * offsets)
        return (np.cumsum(weights * offsets**2) - sums**2 / np.cumsum(weights))[::-1]

    cost = np.full((classes + 1, len(cells) + 1), math.inf)
    cost[0, 0] = 0
    best_start = np.zeros(cost.shape, dtype=int)
    for end in range(1, len(cells) + 1):
        candidates = cost[:-1, :end] + compute_segment_costs(end)
        cost[1:, end], best_start[1:, end] = candidates.min(axis=1), candidates.argmin(
            axis=1
        )
    breaks = [len(cells)]
    for k in range(classes, 0, -1):
        breaks.append(int(best_start[k, breaks[-1]]))
    return breaks[::-1]


def _merge_cells(cells: Sequence[Cell]) -> Cell:
    count = sum(cell.count for cell in cells)
    mean = math.fsum(cell.count * cell.mean for cell in cells) / count
    scatter = math.fsum(
        cell.scatter + cell.count * (cell.mean - mean) ** 2 for cell in cells
    )
    return Cell(cells[0].low, cells[-1].high, count, mean, scatter)
