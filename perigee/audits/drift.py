"""Schema drift detection for lookup documents.

The load reads only the configured fields, so a field that the API adds, drops or changes the
type of would otherwise go unnoticed.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    countDistinct,
    lit,
    lower,
    parse_json,
    schema_of_variant,
    to_json,
    try_parse_json,
    when,
)

from perigee.columns import BATCH
from perigee.session import materialise
from perigee.sources.extracts import read_extract
from perigee.sources.fields import DEFAULT_BODY_FORMAT, BodyFormat
from perigee.sources.responses import accepted, decode_lookups

# More deeply nested documents need extra passes, which process only the remaining subtrees.
_LEVELS_PER_PASS = 5


def field_census(
    raw_lookups: DataFrame, bodies: BodyFormat = DEFAULT_BODY_FORMAT
) -> DataFrame:
    """Profile the fields of accepted lookups by leaf path and JSON type.

    Reports the response count, the first and last batch, and whether the top-level field is loaded.
    """
    lookups = accepted(
        decode_lookups(raw_lookups.withColumn("text", col("body")), bodies)
    )
    loaded_fields = lookups.schema["document"].dataType.names
    null_str = lit(None).cast("string")
    nodes = lookups.withColumns(
        {"top": null_str, "path": null_str, "node": try_parse_json("text")}
    )
    passes = [materialise(_extract_leaves(nodes), "json-leaves")]
    while not (nodes := passes[-1].dropna(subset="deeper")).isEmpty():
        subtrees = nodes.withColumn("node", parse_json("deeper"))
        passes.append(materialise(_extract_leaves(subtrees), "json-leaves"))

    leaves = reduce(DataFrame.union, passes).dropna(subset="json_type")
    # Count distinct responses, as a key containing a dot can have the same path as two nested keys.
    return leaves.groupBy("path", "json_type").agg(
        countDistinct("response_id").alias("responses"),
        F.min(BATCH).alias("first_batch"),
        F.max(BATCH).alias("last_batch"),
        bool_or(col("top").isin(loaded_fields)).alias("kept"),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every field and type in the landed lookups, and when each was first and last seen."""
    return field_census(read_extract(spark, data_dir, "lookup_responses"))


def _extract_leaves(nodes: DataFrame) -> DataFrame:
    """Return each response's distinct leaves, up to `_LEVELS_PER_PASS` levels deep.

    Subtrees below that depth are returned as JSON strings in the `deeper` column.
    """
    for _ in range(_LEVELS_PER_PASS):
        nodes = _explode_children(nodes)
    node_schema = schema_of_variant("node")
    is_container = node_schema.startswith("OBJECT") | node_schema.startswith("ARRAY")
    json_type = (
        when(node_schema.isin("STRING", "BOOLEAN"), lower(node_schema))
        .when(node_schema == "VOID", "null")
        .when(~is_container, "number")
    )
    subtree_json = when(is_container & col("is_new"), to_json("node"))
    typed_nodes = nodes.withColumns({"json_type": json_type, "deeper": subtree_json})
    return typed_nodes.drop("node", "is_new").distinct()


def _explode_children(nodes: DataFrame) -> DataFrame:
    """Explode objects and arrays by one level, preserving leaves and empty containers."""
    children = nodes.sparkSession.tvf.variant_explode_outer(col("node").outer())
    is_new = col("pos").isNotNull()
    path = (
        when(col("key").isNotNull(), concat_ws(".", "path", "key"))
        .when(is_new, concat("path", lit("[]")))
        .otherwise(col("path"))
    )
    return nodes.lateralJoin(children).select(
        "response_id",
        BATCH,
        coalesce("top", "key").alias("top"),
        path.alias("path"),
        coalesce("value", "node").alias("node"),
        is_new.alias("is_new"),
    )
