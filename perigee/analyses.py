"""Registry of the audits, reports and models that run against a live lake's tables.

Each is named after the job that runs it on a directory of extracts. The lake does not store
decoded records, so approaches are extracted from the landed feed instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from perigee.audits import drift, progress, responses, stores
from perigee.models import clipping, composition, hazard, sizes
from perigee.plans.corrections import FACT_COLUMNS
from perigee.plans.lake import Lake
from perigee.plans.runlog import apply_rollbacks
from perigee.reports import asteroids, estimates, periods, timeline
from perigee.sources.records import filter_valid_approaches, with_measures
from perigee.sources.responses import (
    decode_feed,
    decode_lookups,
    extract_feed_approaches,
)

_INPUTS: dict[str, Callable[[Lake], object]] = {
    "facts": lambda lake: lake.silver_approaches.read().select(*FACT_COLUMNS),
    "asteroids": lambda lake: lake.silver_asteroids.read(),
    "runs": lambda lake: apply_rollbacks(lake.run_log.read()),
    "raw_feed": lambda lake: lake.landed("feed_responses"),
    "raw_lookups": lambda lake: lake.landed("lookup_responses"),
    "feed": lambda lake: decode_feed(
        lake.landed("feed_responses"), lake.settings.bodies
    ),
    "lookups": lambda lake: decode_lookups(lake.landed("lookup_responses")),
    "approaches": lambda lake: _typed_approaches(_INPUTS["feed"](lake)),
    "manifest": lambda lake: lake.manifest,
    "bodies": lambda lake: lake.settings.bodies,
    "run_date": lambda lake: lake.settings.run_date,
}

# Maps each analysis name to (function, *input names).
ANALYSES = {
    "feed_envelope_check": (responses.check_envelopes, "feed"),
    "lookup_retry_list": (responses.owed_lookups, "feed", "raw_lookups", "asteroids"),
    "lookup_yield": (responses.measure_yield, "lookups", "manifest"),
    "schema_drift_report": (drift.field_census, "raw_lookups", "bodies"),
    "high_water_marks": (progress.cursors, "runs", "raw_feed", "run_date"),
    "backfill_window_plan": (progress.size_windows, "facts"),
    "window_coverage_gaps": (progress.uncovered_stretches, "runs", "facts"),
    "stranded_batch_audit": (
        progress.batch_verdicts,
        "approaches",
        "facts",
        "runs",
        "run_date",
    ),
    "feed_store_reconciliation": (stores.reconcile, "approaches", "facts"),
    "gold_loss_audit": (stores.mart_losses, "facts", "asteroids"),
    "silver_constraint_check": (stores.check_constraints, "facts", "asteroids"),
    "daily_approach_summary": (periods.summarise_days, "facts", "asteroids"),
    "calendar_rollup": (periods.roll_up_calendar, "facts"),
    "closest_approaches_per_week": (periods.rank_closest, "facts", "asteroids"),
    "asteroid_approach_profile": (asteroids.profile_asteroids, "facts", "asteroids"),
    "size_albedo_distribution": (asteroids.cross_size_and_albedo, "facts", "asteroids"),
    "encounter_episodes": (timeline.fold_encounters, "facts"),
    "concurrent_approaches": (timeline.count_others_nearby, "facts"),
    "record_close_approaches": (timeline.find_records, "facts"),
    "approx_frequent_asteroids": (estimates.frequent_asteroids, "facts"),
    "approx_monthly_quantiles": (estimates.monthly_quantiles, "facts"),
    "sigma_clipped_velocity": (clipping.typical_velocities, "facts"),
    "hazard_classifier": (hazard.score_hazard, "asteroids", "facts"),
    "diameter_from_magnitude": (sizes.impute_diameters, "asteroids"),
    "albedo_composition_classes": (composition.classify_by_albedo, "asteroids"),
}


def run_analysis(lake: Lake, name: str) -> DataFrame:
    """Run one of `ANALYSES` against the current state of the lake, without modifying it."""
    analysis, *input_names = ANALYSES[name]
    return analysis(*(_INPUTS[input_name](lake) for input_name in input_names))


def _typed_approaches(feed: DataFrame) -> DataFrame:
    return with_measures(filter_valid_approaches(extract_feed_approaches(feed)))
