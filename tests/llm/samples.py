"""Synthetic documents and helpers for testing the corpus operators."""

import random
from collections.abc import Iterable
from importlib import resources

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from perigee.session import create_local_df

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "key row fingerprint root first score hits count token address rule hashes at seed bits start"
    " block bucket counted ids norm vector id place content bundle turns shard_id"
).split()


def random_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate random digit-free words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        f"w{n}".translate(str.maketrans("0123456789", "aeioubdkmn")) for n in word_ids
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, non-ASCII and long texts, and duplicate and null ids."""
    texts = [
        None,
        "",
        " \t\n ",
        "One",
        "ÉTÉ Two",
        "雪 \x00 😀 x",
        random_text(70_000, seed=1),
    ]
    duplicate_row_id = first_id + 100
    shared_id = first_id + 101
    return [
        *enumerate(texts, first_id),
        (duplicate_row_id, random_text(40, seed=2)),
        (duplicate_row_id, random_text(40, seed=2)),
        (shared_id, random_text(40, seed=3)),
        (shared_id, random_text(40, seed=4)),
        (None, random_text(40, seed=5)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    docs = create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return with_clashing_columns(docs)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(query_name: str, **tables: DataFrame) -> pa.Table:
    """Run one of the package's SQL files against the given tables in DuckDB."""
    statement = (
        resources.files("perigee.llm") / "sql" / f"{query_name}.sql"
    ).read_text()
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        return connection.sql(statement).to_arrow_table()
