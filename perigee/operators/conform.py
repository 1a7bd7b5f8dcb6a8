"""Select, cast and rename columns, as individual steps or driven by a manifest."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from perigee.functions.names import quoted
from perigee.functions.text import try_parse_id, try_parse_number
from perigee.manifest import TableSpec

FIRST_SEGMENT = r"^[^.]+"
LAST_SEGMENT = r"[^.]+$"

# Aliases for Spark types: `identifier` (an id of unsigned digits) and the NumPy dtype names.
_TYPE_ALIASES = {
    "identifier": "bigint",
    "bool": "boolean",
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float32": "float",
    "float64": "double",
    "datetime64[ns]": "timestamp_ntz",
}


class ColumnError(ValueError):
    """Raised when a required column is missing or a column name would be duplicated."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail fast with `ColumnError` if `df` is missing any of the given columns."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise ColumnError(f"Missing columns {missing}; the table has {available}")


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise `ColumnError` on duplicate names. Like Spark, the check is case-insensitive."""
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ColumnError(f"Several columns would be named {duplicates}")


def keep_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the listed columns in the DataFrame's order, ignoring any that do not exist."""
    return df.select(*(quoted(name) for name in df.columns if name in names))


def ordered_select(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the listed columns in the given order. All must exist."""
    require_columns(df, names)
    return df.select(*map(quoted, names))


def rename_by_pattern(df: DataFrame, pattern: str) -> DataFrame:
    """Shorten each column name to its first match of the regex `pattern`, if any."""
    names = [_shorten_name(name, pattern) for name in df.columns]
    require_distinct_names(names)
    return df.toDF(*names)


def cast_columns(
    df: DataFrame, types: Mapping[str, str], lenient: bool = False
) -> DataFrame:
    """Cast the named columns and pass the others through.

    A value that cannot be cast fails the job, or becomes null if `lenient`. Integers never wrap
    on overflow, regardless of the session's ANSI setting.
    """
    casts = _lenient_casts(df, types)
    if not lenient:
        casts = {
            name: _raise_on_failed_cast(name, value, types[name])
            for name, value in casts.items()
        }
    return df.withColumns(casts)


def cast_failures(
    df: DataFrame, types: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per value that a lenient cast would set to null, with the `keep` columns."""
    checks = [
        struct(
            lit(name).alias("column_name"),
            lit(_spark_type(types[name])).alias("target_type"),
            when(value.isNull(), col(quoted(name)).cast("string")).alias("raw_value"),
        )
        for name, value in _lenient_casts(df, types, skip_unchanged=False).items()
    ]
    return df.select(*map(quoted, keep), inline(array(*checks))).dropna(
        subset="raw_value"
    )


def clean_table(df: DataFrame, spec: TableSpec, carry: Sequence[str] = ()) -> DataFrame:
    """Apply a table's manifest: select its columns in order, cast them and shorten their names.

    `carry` lists extra columns to pass through. Spark collapses the steps into one projection.
    """
    df = ordered_select(df, [*spec.names, *carry])
    df = cast_columns(df, spec.types(lenient=False))
    df = cast_columns(df, spec.types(lenient=True), lenient=True)
    names = [
        column.rename or _shorten_name(column.name, spec.shorten_to)
        for column in spec.columns
    ]
    require_distinct_names([*names, *carry])
    return df.toDF(*names, *carry)


def _shorten_name(name: str, pattern: str | None) -> str:
    match = pattern and re.search(pattern, name)
    return match.group() if match else name


def _spark_type(type_name: str) -> str:
    return _TYPE_ALIASES.get(type_name, type_name)


def _lenient_casts(
    df: DataFrame, types: Mapping[str, str], skip_unchanged: bool = True
) -> dict[str, Column]:
    require_columns(df, types)
    source_types = dict(df.dtypes)
    return {
        name: _lenient_cast(col(quoted(name)), source_types[name], target_type)
        for name, target_type in types.items()
        if not (skip_unchanged and source_types[name] == _spark_type(target_type))
    }


def _lenient_cast(value: Column, source_type: str, target_type: str) -> Column:
    if source_type == "string" and target_type == "identifier":
        return try_parse_id(value)
    if source_type == "string" and _spark_type(target_type) in ("float", "double"):
        value = try_parse_number(value)
    return value.try_cast(_spark_type(target_type))


def _raise_on_failed_cast(name: str, cast_value: Column, target_type: str) -> Column:
    raw_value = col(quoted(name))
    error_prefix = lit(f"Column {name} holds a value that does not fit {target_type}: ")
    message = concat(error_prefix, raw_value.cast("string"))
    return coalesce(cast_value, when(raw_value.isNotNull(), raise_error(message)))
