"""The API response body format, and the extra fields to ingest into the lake."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, schema_of_variant, try_variant_get, when
from pyspark.sql.types import StructType, VariantType

from perigee.functions.names import quoted
from perigee.functions.text import try_parse_id
from perigee.operators.conform import require_distinct_names


@dataclass(frozen=True)
class BodyFormat:
    """The envelope fields of feed and catalogue pages, and extra leaf fields to extract.

    `approach_fields` and `asteroid_fields` map dotted paths to types. `string` accepts only a JSON
    string, `identifier` a quoted or unquoted unsigned integer, and any other Spark type any value
    castable to it. A missing path or a type mismatch yields null and does not reject the record.
    """

    feed_envelope: str = "near_earth_objects"
    catalogue_envelope: str = "objects"
    approach_fields: Mapping[str, str] = field(default_factory=dict)
    asteroid_fields: Mapping[str, str] = field(default_factory=dict)


DEFAULT_BODY_FORMAT = BodyFormat()


def extend_schema_with_extras(ddl: str, extras: Mapping[str, str]) -> str:
    """Add a variant field, which accepts any value, at each path's first segment not in `ddl`."""
    if not extras:
        return ddl
    schema = StructType.fromDDL(ddl)
    for path in extras:
        parent = schema
        for name in path.split("."):
            if isinstance(parent, StructType):
                if name not in parent.names:
                    parent.add(name, VariantType())
                parent = parent[name].dataType
    return schema.toDDL()


def get_retained_columns(
    records: DataFrame, ddl: str, extras: Mapping[str, str]
) -> list[str]:
    """Return the quoted names of the columns that are declared in `ddl` or contain extra fields."""
    names = [*StructType.fromDDL(ddl).names, *(path.split(".")[0] for path in extras)]
    return [quoted(name) for name in dict.fromkeys(names) if name in records.columns]


def with_extra_fields(flat_df: DataFrame, extras: Mapping[str, str]) -> DataFrame:
    """Replace variant columns in flattened records with the extra fields, named by dotted path."""
    if not extras:
        return flat_df
    variant_cols = [name for name, dtype in flat_df.dtypes if dtype == "variant"]
    columns = {
        name: col(quoted(name)) for name in flat_df.columns if name not in variant_cols
    }
    for path, target_type in extras.items():
        parent = next(
            (name for name in variant_cols if f"{path}.".startswith(f"{name}.")), None
        )
        if parent is None:
            columns.setdefault(
                path, _cast_variant(lit(None).cast("variant"), target_type)
            )
        else:
            leaf = try_variant_get(
                quoted(parent), f"${path.removeprefix(parent)}", "variant"
            )
            columns[path] = _cast_variant(leaf, target_type)
    require_distinct_names(columns)
    return flat_df.select(*(value.alias(name) for name, value in columns.items()))


def _cast_variant(variant: Column, target_type: str) -> Column:
    source_type = schema_of_variant(variant)
    text = try_variant_get(variant, "$", "string")
    if target_type == "string":
        return when(source_type == "STRING", text)
    if target_type == "identifier":
        return try_parse_id(when(source_type.isin("STRING", "BIGINT"), text))
    return try_variant_get(variant, "$", target_type)
