"""Run log: an append-only table of window load attempts, from which the cursor is derived.

Each attempt is logged twice under one `run_id`: with a null status before it writes any data, and
with its final status when it ends. Only a `completed` row advances the cursor, and only a
`rolled_back` row rewinds it.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, collect_set, desc, least, lit, when

from perigee.manifest import APPROACHES
from perigee.operators.batches import WINDOW
from perigee.session import create_local_df
from perigee.sources.extracts import SCHEMAS
from perigee.sources.table import Table

COMPLETED = "completed"
FAILED = "failed"
# A window reloaded ahead of the cursor. It remains due so that earlier windows are not skipped.
LOADED_AHEAD = "loaded_ahead"
ROLLED_BACK = "rolled_back"

_SCHEMA = f"""{SCHEMAS["run_log"]},
    batch_date date, fetched bigint, inserted bigint, upserted bigint, new_asteroids bigint,
    pages bigint"""


class Attempt(NamedTuple):
    """A run log row. `batch_date` tags the window's rows and is stable across retries."""

    run_id: int
    table_name: str
    start_date: date
    end_date: date
    started_at: datetime
    finished_at: datetime | None
    status: str | None
    batch_date: date
    fetched: int = 0
    inserted: int = 0
    upserted: int = 0
    new_asteroids: int = 0
    pages: int = 0


class LoadPosition(NamedTuple):
    """Load progress: the next window's start date, the latest loaded batch and the latest run id.

    `stopped_batches` holds the batch dates of attempts that never finished, oldest first.
    """

    cursor: date
    last_loaded_batch: date | None = None
    last_run_id: int = 0
    stopped_batches: Sequence[date] = ()

    @property
    def completed_until(self) -> date:
        """The cursor, or `date.min` if no load has completed."""
        return self.cursor if self.last_loaded_batch else date.min


def is_completed_load() -> Column:
    """Return a predicate matching log rows for completed loads of the approach facts."""
    return (col("table_name") == APPROACHES) & col("status").eqNullSafe(COMPLETED)


def apply_rollbacks(runs: DataFrame) -> DataFrame:
    """Cap each run's `end_date` at any later rollback date and mark undone runs as rolled back."""
    latest_first = Window.partitionBy("table_name").orderBy(desc("run_id"))
    rollback_date = F.min(when(col("status") == ROLLED_BACK, col("end_date"))).over(
        latest_first
    )
    status = when(col("start_date") >= rollback_date, ROLLED_BACK).otherwise(
        col("status")
    )
    return runs.withColumns(
        {"end_date": least("end_date", rollback_date), "status": status}
    )


def find_position(runs: DataFrame, run_date: date) -> LoadPosition:
    """Derive the load position from log rows. Reloading an old window never rewinds the cursor.

    Until a window completes, the cursor is the earliest batch date of any interrupted attempt.
    Otherwise a retry on a later day would start a new window and orphan the earlier batch.
    """
    is_completed = is_completed_load()
    has_ended = col("status").isNotNull()
    batch = (
        col("batch_date") if "batch_date" in runs.columns else lit(None).cast("date")
    )
    # The log grows by only a few rows a week, so coalesce to one partition to avoid a shuffle.
    summary = apply_rollbacks(runs.coalesce(1)).agg(
        F.max(when(is_completed | (col("status") == ROLLED_BACK), col("end_date"))),
        F.max(when(is_completed, col("start_date"))),
        F.max("run_id"),
        array_except(collect_set(batch), collect_set(when(has_ended, batch))),
    )
    cursor, last_batch, last_run_id, stopped_batches = summary.first()
    cursor = cursor or min(stopped_batches, default=run_date)
    return LoadPosition(cursor, last_batch, last_run_id or 0, sorted(stopped_batches))


class RunLog:
    """Reads and writes a lake's run log table."""

    def __init__(self, table: Table):
        self.table = table

    def read(self) -> DataFrame:
        return self.table.read() if self.table.exists() else self._frame([])

    def position(self, run_date: date) -> LoadPosition:
        return (
            find_position(self.read(), run_date)
            if self.table.exists()
            else LoadPosition(run_date)
        )

    def adopt(self, earlier_runs: DataFrame) -> None:
        """Initialise the log with the run history of another loader."""
        rows = self._frame([]).unionByName(earlier_runs, allowMissingColumns=True)
        self.table.save(rows, mode="error")

    def begin(self, window_starts: Sequence[date], last_run_id: int) -> list[Attempt]:
        """Record the start of a load attempt for each window."""
        now = _utc_now()
        attempts = [
            Attempt(
                run_id,
                APPROACHES,
                start,
                start + WINDOW,
                now,
                None,
                None,
                batch_date=start,
            )
            for run_id, start in enumerate(window_starts, last_run_id + 1)
        ]
        return self._append(attempts)

    def finish(self, attempts: Sequence[Attempt]) -> list[Attempt]:
        """Record the outcome of each attempt. This is the write that advances the cursor."""
        return self._append(
            [attempt._replace(finished_at=_utc_now()) for attempt in attempts]
        )

    def roll_back(self, rollback_date: date, last_run_id: int) -> None:
        """Record a rollback of the windows from `rollback_date` on, rewinding the cursor to it."""
        now = _utc_now()
        self._append(
            [
                Attempt(
                    last_run_id + 1,
                    APPROACHES,
                    rollback_date,
                    rollback_date,
                    now,
                    now,
                    ROLLED_BACK,
                    rollback_date,
                )
            ]
        )

    def _append(self, attempts: list[Attempt]) -> list[Attempt]:
        if attempts:
            self.table.append(self._frame(attempts).coalesce(1), arranged=True)
        return attempts

    def _frame(self, attempts: Sequence[Attempt]) -> DataFrame:
        return create_local_df(self.table.spark, attempts, _SCHEMA)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
