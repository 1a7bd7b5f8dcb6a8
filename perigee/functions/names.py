"""Helpers for referencing columns, including flattened columns with dots in their names."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark does not parse it as a nested field path."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Return a `Column` from either a column or its name, as Spark's built-in functions accept."""
    return col(value) if isinstance(value, str) else value
