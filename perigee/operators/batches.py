"""Helpers for API request date windows and ingestion batches."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    transform,
    when,
)

from perigee.columns import BATCH
from perigee.functions.names import ColumnOrName

# An API request covers a start date and at most this many days after it, both ends inclusive.
WINDOW_DAYS = 7
WINDOW = timedelta(days=WINDOW_DAYS)


def split_into_date_windows(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName
) -> DataFrame:
    """Explode each row's date range into the windows that cover it, as `start_date`, `end_date`.

    Each window ends on the next one's start, so they overlap by a day. A null range yields no rows.
    """
    start_dates = date_range(start, greatest(start, date_sub(end, 1)), WINDOW_DAYS)
    windows = df.withColumn("start_date", explode(start_dates))
    return windows.withColumn("end_date", date_add("start_date", WINDOW_DAYS))


def date_range(start: ColumnOrName, end: ColumnOrName, step_days: int = 1) -> Column:
    """Return an array of dates from `start` to `end` inclusive, regardless of session time zone."""
    offsets = sequence(lit(0), datediff(end, start), lit(step_days))
    return transform(offsets, lambda offset: date_add(start, offset))


def fill_missing_days(df: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for each missing date between the earliest and the latest.

    `df` has one row per day, so even centuries of data fit in the single-partition window.
    """
    fill_until = coalesce(
        date_sub(lead(date_col).over(Window.orderBy(date_col)), 1), date_col
    )
    ranges = df.withColumn("_until", fill_until)
    filled = ranges.withColumn("_day", explode(date_range(date_col, "_until")))
    is_original_row = col("_day") == col(date_col)
    values = [
        when(is_original_row, col(c)).alias(c) for c in df.columns if c != date_col
    ]
    return filled.select(col("_day").alias(date_col), *values)


def with_batch_date(df: DataFrame, batch_date: date) -> DataFrame:
    """Add the batch date column. The date is passed in, never read from the system clock."""
    return df.withColumn(BATCH, lit(batch_date))


def in_batches(batch_dates: Sequence[date]) -> Column:
    """Return a predicate that matches rows in any of the given batches."""
    return col(BATCH).isin(list(batch_dates))


def filter_batches(df: DataFrame, batch_dates: Sequence[date]) -> DataFrame:
    """Filter `df` to the given batches, or return it unchanged if it has no batch column."""
    return df.filter(in_batches(batch_dates)) if BATCH in df.columns else df


def batch_dates(df: DataFrame) -> list[date]:
    """Collect the distinct batch dates, oldest first. There is at most one batch per day."""
    return sorted(row[BATCH] for row in df.select(BATCH).distinct().collect())
