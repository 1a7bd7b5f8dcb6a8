"""`foreachBatch` sinks that merge micro-batches into a lake's tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from perigee.columns import BATCH
from perigee.operators.batches import filter_batches
from perigee.plans.lake import Lake
from perigee.session import create_local_df
from perigee.sources.extracts import SCHEMAS, read_extract_files, stream_extract
from perigee.sources.files import FileSystem
from perigee.sources.table import FILE_URI

# Reads the current dimension. A DataFrame would hold stale references to files an upsert replaces.
AsteroidReader = Callable[[], DataFrame]


def start_merge_stream(
    lake: Lake,
    name: str,
    stream: DataFrame,
    merge: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Call `merge` on each micro-batch, checkpointing to the lake's control directory.

    With a trigger interval `every`, such as "10 minutes", the query runs until stopped. Without
    one it processes all available data, terminates, and resumes from the checkpoint on restart.
    """
    return _start_query(
        lake, name, stream, lambda batch_df, batch_id: merge(batch_df), every
    )


def start_ordered_merge_stream(
    lake: Lake,
    name: str,
    extract: str,
    merge: Callable[[DataFrame, list[date]], None],
    every: str | None,
) -> StreamingQuery:
    """Like `start_merge_stream`, for an extract whose batches must be complete and in date order.

    Limiting files per trigger would split batches, so the stream only discovers which batches the
    new files contain. `merge` receives their rows and dates, `windows_per_pass` batches at a time.
    Passes are checkpointed, so a restart during a long backlog replays at most one pass.
    """
    spark = lake.spark
    landing_dir = lake.settings.landing
    chunk_size = lake.settings.windows_per_pass
    checkpoint_fs = FileSystem(spark, _checkpoint_path(lake, name))

    def process_batch(new_files: DataFrame, batch_id: int) -> None:
        files_by_date = dict(
            new_files.groupBy(BATCH).agg(collect_set("file")).collect()
        )
        if not files_by_date:
            merge(create_local_df(spark, [], SCHEMAS[extract]), [])
        for batch_dates in (
            sorted(files_by_date)[i : i + chunk_size]
            for i in range(0, len(files_by_date), chunk_size)
        ):
            marker = f"{_checkpoint_path(lake, name)}/pass-{batch_id}-{batch_dates[0]}-{batch_dates[-1]}"
            if checkpoint_fs.exists(marker):
                continue
            uris = sorted(
                {uri for batch_date in batch_dates for uri in files_by_date[batch_date]}
            )
            df = read_extract_files(spark, landing_dir, extract, uris)
            merge(filter_batches(df, batch_dates), batch_dates)
            if batch_dates[-1] < max(files_by_date):
                checkpoint_fs.touch(marker)

    stream = stream_extract(spark, landing_dir, extract, files_per_trigger=None)
    new_files = stream.select(BATCH, col(FILE_URI).alias("file"))
    return _start_query(lake, name, new_files, process_batch, every)


def _checkpoint_path(lake: Lake, name: str) -> str:
    return f"{lake.settings.control}/checkpoints/{name}"


def _start_query(
    lake: Lake,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.option(
        "checkpointLocation", _checkpoint_path(lake, name)
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
