"""Tests for reading the corpus tables."""

from pyspark.sql.functions import spark_partition_id

from perigee.llm.corpus import read_documents
from tests.compare import assert_rows
from tests.llm.samples import documents, edge_case_rows, get_physical_plan


def test_single_small_file_is_repartitioned_across_all_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    rows = [*edge_case_rows(), *((n, "text") for n in range(num_cores))]
    documents(spark, rows, partitions=1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    docs = read_documents(spark, str(tmp_path))
    assert docs.select(spark_partition_id()).distinct().count() == num_cores
    assert_rows(docs.select("doc_id", "text"), rows)


def test_multiple_files_are_read_without_shuffle(spark, tmp_path):
    documents(spark, edge_case_rows(), partitions=2).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert "Exchange" not in get_physical_plan(read_documents(spark, str(tmp_path)))
