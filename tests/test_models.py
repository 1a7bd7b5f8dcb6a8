"""Tests for fitted statistics and models, using brute-force references or held-out data."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col

from perigee.models.clipping import sigma_clip
from perigee.models.composition import albedo_composition_classes, classify_by_albedo
from perigee.models.hazard import hazard_classifier, score_hazard
from perigee.models.sizes import impute_diameters
from perigee.session import create_local_df
from perigee.sources.extracts import SCHEMAS, read_extract
from tests.builders import write_extracts
from tests.compare import assert_rows, collect_rows
from tests.odd_rows import EdgeCaseRowGenerator

HAZARD_FLAG_COLUMN = "is_potentially_hazardous_asteroid"


def asteroids(spark, magnitudes, diameters=None):
    sizes = diameters or [0.5] * len(magnitudes)
    rows = [
        (n, "", "", None, h, d, d, 0) for n, (h, d) in enumerate(zip(magnitudes, sizes))
    ]
    return create_local_df(spark, rows, SCHEMAS["stored_asteroids"])


def area_under_curve(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return float(np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_sigma_clip_matches_numpy_reference(spark):
    rng = np.random.default_rng(0)
    groups = [
        rng.lognormal(10, 1.5, 20_000),
        rng.standard_cauchy(20_000),
        np.round(rng.normal(0, 3, 5_000)),
        np.append(rng.normal(1, 1e-6, 500), [1e30, -1e20]),
        3.0 ** np.arange(60),
    ]

    def compute_clipped_stats(values: np.ndarray) -> tuple:
        inliers, iterations = values, 0
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std()
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        return (
            len(inliers),
            len(values) - len(inliers),
            iterations,
            float(inliers.mean()),
            float(inliers.std()),
        )

    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    result_df = sigma_clip(
        create_local_df(spark, rows, "key int, value double"), ["key"], "value"
    )
    assert_rows(
        result_df,
        [(key, *compute_clipped_stats(values)) for key, values in enumerate(groups)],
    )


def test_sigma_clip_keeps_constant_values_and_values_at_the_threshold(spark):
    rows = (
        [(1, 0.1)] * 7 + [(2, 5.0), (2, None), (3, None)] + [(4, 0.7)] * 9 + [(4, 1.7)]
    )
    result_df = sigma_clip(
        create_local_df(spark, rows, "key int, value double"), ["key"], "value"
    )
    assert_rows(
        result_df,
        [(1, 7, 0, 0, 0.1, 0.0), (2, 1, 0, 0, 5.0, 0.0), (4, 10, 0, 0, 0.8, 0.3)],
    )


@pytest.mark.parametrize(
    "magnitudes",
    [
        np.random.default_rng(1).normal(20, 1, 120).tolist(),
        [*np.random.default_rng(2).normal(20, 1e-3, 100), -30.0],
        [20.0] * 50 + [20.001, 20.002, 20.004],
    ],
)
def test_within_class_sum_of_squares_is_near_optimal(spark, magnitudes):
    pdf = classify_by_albedo(asteroids(spark, magnitudes)).toArrow().to_pandas()
    log_albedos = np.sort(np.log10(pdf.albedo.to_numpy()))
    splits = itertools.combinations(range(1, len(log_albedos)), 2)
    min_sse = min(
        sum(part.var() * len(part) for part in np.split(log_albedos, cuts))
        for cuts in splits
    )
    assert len(pdf) == len(magnitudes)
    assert (np.log10(pdf.albedo / pdf.class_albedo) ** 2).sum() <= 1.1 * min_sse


@pytest.mark.parametrize(
    ("magnitudes", "classes"),
    [([None], []), ([20.0, 20.0], [1, 1]), ([20.0, 20.001, None], [2, 1])],
)
def test_low_cardinality_albedos_get_one_class_per_value(spark, magnitudes, classes):
    result_df = classify_by_albedo(asteroids(spark, magnitudes))
    assert_rows(
        result_df.select("neo_reference_id", "composition_class"), enumerate(classes)
    )


def test_classes_are_ordered_and_class_albedo_is_the_geometric_mean(spark, extracts):
    pdf = (
        albedo_composition_classes(spark, extracts)
        .toArrow()
        .to_pandas()
        .sort_values("albedo")
    )
    assert pdf.composition_class.is_monotonic_increasing
    assert set(pdf.composition_class) == {1, 2, 3}
    for _, group in pdf.groupby("composition_class"):
        assert np.allclose(
            group.class_albedo, np.exp(np.log(group.albedo).mean()), rtol=1e-9
        )


def test_diameters_are_imputed_only_when_a_regression_can_be_fitted(spark):
    imputed_df = impute_diameters(
        asteroids(spark, [15, 20, 25, None], [10.0, 1.0, -1.0, None])
    )
    expected = [(0, 10.0, 10.0, False), (1, 1.0, 1.0, False), (2, 0.1, 0.1, True)]
    assert_rows(imputed_df, [*expected, (3, None, None, False)])
    no_fit_df = impute_diameters(asteroids(spark, [22.1, 22.1, 25], [1.0, 2.0, 0.0]))
    assert_rows(
        no_fit_df,
        [(0, None, 1.0, False), (1, None, 2.0, False), (2, None, None, False)],
    )


def test_hazard_scores_rank_held_out_asteroids_without_label_leakage(spark, extracts):
    stored_df = read_extract(spark, extracts, "stored_asteroids")
    scored_df = hazard_classifier(spark, extracts)
    test_rows = (
        scored_df.where("split = 'test'").join(stored_df, "neo_reference_id").collect()
    )
    labels = [row.label for row in test_rows]
    brightness = [-(row.absolute_magnitude_h or 99) for row in test_rows]
    baseline_auc = area_under_curve(brightness, labels)
    assert (
        area_under_curve([row.score for row in test_rows], labels)
        >= baseline_auc - 0.03
    )

    flipped_df = stored_df.withColumn(
        HAZARD_FLAG_COLUMN,
        col(HAZARD_FLAG_COLUMN) != (col("neo_reference_id") % 5 == 0),
    )
    rescored_df = score_hazard(
        flipped_df, read_extract(spark, extracts, "stored_approaches")
    )
    assert_rows(rescored_df.drop("label"), collect_rows(scored_df.drop("label")))


@pytest.mark.parametrize("flags", [[None], [True], [True, False]])
def test_every_asteroid_gets_a_hazard_score_with_missing_or_uninformative_labels(
    spark, tmp_path, flags
):
    tables = EdgeCaseRowGenerator(seed=5).extracts()
    for asteroid, flag in zip(tables["stored_asteroids"], itertools.cycle(flags)):
        asteroid[HAZARD_FLAG_COLUMN] = flag
    scores = [
        row.score
        for row in hazard_classifier(
            spark, write_extracts(tmp_path, **tables)
        ).collect()
    ]
    assert len(scores) == len(tables["stored_asteroids"])
    assert all(0 <= score <= 1 for score in scores)
