"""Explode and flatten nested records."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import StructType

from perigee.functions.names import ColumnOrName, quoted
from perigee.operators.conform import require_distinct_names


def explode_records(
    df: DataFrame,
    array_column: ColumnOrName,
    parent_columns: Sequence[str],
    position_column: str | None = None,
) -> DataFrame:
    """Explode an array into one row per struct, with `parent_columns` and the struct's fields.

    Null and empty arrays produce no rows. `position_column`, if given, holds the array index.
    """
    quoted_parents = [quoted(name) for name in parent_columns]
    exploded_df = df.select(
        *quoted_parents, posexplode(array_column).alias("_position", "_record")
    )
    position_exprs = (
        [col("_position").alias(position_column)] if position_column else []
    )
    return exploded_df.select(*quoted_parents, *position_exprs, "_record.*")


def flatten_structs(
    df: DataFrame, separator: str = ".", whole: Sequence[str] = ()
) -> DataFrame:
    """Recursively flatten structs into one column per leaf field, named by its path.

    Arrays, maps and the columns listed in `whole` are left unchanged.
    """
    paths = list(_leaf_paths(df.schema, whole))
    names = [separator.join(path) for path in paths]
    require_distinct_names(names)
    return df.select(*(".".join(map(quoted, path)) for path in paths)).toDF(*names)


def _leaf_paths(
    schema: StructType, whole: Sequence[str] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType) and field.name not in whole:
            yield from (
                (field.name, *subpath) for subpath in _leaf_paths(field.dataType)
            )
        else:
            yield (field.name,)
