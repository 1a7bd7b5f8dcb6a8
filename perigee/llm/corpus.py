"""Corpus table schemas and readers, and column expressions shared across operators."""

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from perigee.session import materialise, repartition_if_small
from perigee.sources.extracts import extract_path
from perigee.sources.files import list_input_files

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which has at least the columns listed in `SCHEMAS`."""
    return spark.read.parquet(extract_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, partitioned for CPU-intensive text processing.

    A single small file is repartitioned across all cores, since it may contain one row group and
    run as one task. Tables with multiple files or many splits keep their input partitioning.
    """
    docs = read_table(spark, data_dir, "documents")
    return repartition_if_small(docs) if len(list_input_files(docs)) == 1 else docs


def resolve_tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a vocabulary file in `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can decode them."""
    return coalesce(make_valid_utf8(column), lit(""))


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo `folds` is `fold`. False for null ids."""
    assigned_fold = crc32(col(id_column).cast("string").cast("binary")) % folds
    return assigned_fold.eqNullSafe(fold)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes texts with duplicate or null ids."""
    return F.struct(
        col(id_column).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique integer `row_id` to use as the join key for per-row results.

    The existing integer ids are reused if they are all non-null and unique. Otherwise new ids are
    generated and materialised to shared storage, so that they stay stable across task retries.
    """
    row_count, distinct_count = df.agg(count("*"), count_distinct(id_column)).first()
    if row_count == distinct_count:
        return df.withColumn("row_id", col(id_column).cast("bigint"))
    return materialise(
        df.withColumn("row_id", monotonically_increasing_id()), "numbered"
    )


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any column of the same name."""
    temp_column = unique_column_name()
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def count_text_bytes(docs: DataFrame, text_column: str = "text") -> int:
    """Return the total size of the text column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length(text_column))).first()[0] or 0
