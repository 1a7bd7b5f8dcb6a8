"""Corpus pipeline for `perigee.llm` that turns raw documents into token ids.

Each stage takes the Spark session, the previous stage's output, and the directory of corpus
tables. Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from perigee.llm.corpus import read_table, unique_column_name
from perigee.llm.decontamination import drop_contaminated
from perigee.llm.pii import pseudonymise
from perigee.llm.queries import (
    encode_with_digests,
    fit_corpus_lexicon,
    get_pseudonym_key,
)
from perigee.llm.simhash import drop_near_duplicates
from perigee.llm.toxicity import drop_toxic
from perigee.session import materialise


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted to the labels in `sf_dir`."""
    return drop_toxic(docs, fit_corpus_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, updating `n_chars` where the text length changes."""
    original_length_col = unique_column_name()
    length = F.length("text").cast("bigint")
    with_length = docs.withColumn(original_length_col, length)
    pseudonymised = pseudonymise(
        with_length, get_pseudonym_key(spark), counts_column=None
    )
    n_chars = when(length != col(original_length_col), length).otherwise(col("n_chars"))
    return pseudonymised.withColumn("n_chars", n_chars).drop(original_length_col)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece `ids`, with digests of the ids and decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", replace_personal_data),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materialising each result to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
