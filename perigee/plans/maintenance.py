"""Lake maintenance: compact every table and report replaced files past their retention period.

Rewrites retain the files they replace so that a bad rewrite can be reverted manually. This job
never deletes them. It reports the expired folders and their size for the owner to clean up.
"""

import logging
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from perigee.config import Settings
from perigee.operators.layout import FILE_BYTES, compact_table
from perigee.session import run_concurrently
from perigee.sources.files import FileSystem, list_input_files
from perigee.sources.table import Table

logger = logging.getLogger(__name__)


class TableReport(NamedTuple):
    """Maintenance result for one table. `error` is set if maintenance failed."""

    stage: str
    table_name: str
    files_before: int | None = None
    files_after: int | None = None
    expired: tuple[str, ...] = ()
    expired_bytes: int = 0
    error: str | None = None


def maintain_lake(
    spark: SparkSession, settings: Settings, target_file_bytes: int = FILE_BYTES
) -> list[TableReport]:
    """Maintain every table in the stage folders. A failure on one table does not stop the rest."""

    def maintain_table(stage: str, name: str) -> TableReport:
        try:
            table = Table(spark, f"{settings.stages[stage]}/{name}")
            files_before = len(list_input_files(table.read()))
            compact_table(table, target_file_bytes)
            expired = table.leftovers(
                datetime.now(UTC) - timedelta(days=settings.retention_days)
            )
            expired_bytes = sum(map(FileSystem(spark, table.path).bytes_below, expired))
            files_after = len(list_input_files(table.read()))
            return TableReport(
                stage, name, files_before, files_after, tuple(expired), expired_bytes
            )
        except Exception as error:
            summary = f"{type(error).__name__}: {error}".splitlines()[0]
            logger.error("Could not maintain %s table %s. %s", stage, name, summary)
            return TableReport(stage, name, error=summary)

    jobs = [
        partial(maintain_table, stage, name)
        for stage, folder in settings.stages.items()
        for name in _list_table_names(spark, folder)
    ]
    return run_concurrently(spark, *jobs)


def _list_table_names(spark: SparkSession, folder: str) -> list[str]:
    fs = FileSystem(spark, folder)
    return [
        name for name in fs.visible_names(folder) if fs.is_folder(f"{folder}/{name}")
    ]
