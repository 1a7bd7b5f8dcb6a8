"""Tests that clustering, compaction and maintenance change the file layout but preserve rows."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, exp, lit, md5, when, xxhash64

from perigee.config import Settings
from perigee.operators.layout import cluster_table, compact_table
from perigee.plans.maintenance import maintain_lake
from perigee.plans.storage import zorder_cluster
from perigee.sources.extracts import read_extract
from perigee.sources.table import Table
from tests.compare import assert_rows, collect_rows


def mean_coverage(pdf, column: str, file_column: str) -> float:
    """Return the mean fraction of a column's non-null values within each file's min/max range."""
    values = np.sort(pdf[column].dropna().to_numpy())
    ranges = (
        pdf.dropna(subset=[column]).groupby(file_column)[column].agg(["min", "max"])
    )
    counts = values.searchsorted(ranges["max"], "right") - values.searchsorted(
        ranges["min"]
    )
    return counts.mean() / len(values)


def read_with_file_paths(table: Table):
    return (
        table.read()
        .withColumn("file", col("_metadata.file_path"))
        .toArrow()
        .to_pandas()
    )


def count_files(table: Table) -> int:
    return len(table.read().inputFiles())


def test_zorder_narrows_both_column_ranges_and_balances_files(spark, extracts):
    clustered_df = zorder_cluster(spark, extracts)
    stored_df = read_extract(spark, extracts, "stored_approaches")
    assert_rows(clustered_df.drop("file_number"), collect_rows(stored_df))
    pdf = clustered_df.toArrow().to_pandas()
    rows_per_file = pdf.groupby("file_number").size()
    assert len(rows_per_file) >= 16 and rows_per_file.max() <= 3 * rows_per_file.mean()
    assert mean_coverage(pdf, "miss_distance", "file_number") <= 0.5
    assert mean_coverage(pdf, "relative_velocity", "file_number") <= 0.5


@pytest.mark.parametrize(
    ("columns", "most"), [(["day"], 0.25), (["text", "day", "a.b"], 0.7)]
)
def test_clustering_supports_mixed_types_and_splits_skewed_keys_across_files(
    spark, tmp_path, columns, most
):
    skewed_id = when(col("id") % 3 > 0, col("id")).otherwise(0)
    df = spark.range(9000).select(
        md5(skewed_id.cast("string")).alias("text"),
        date_add(lit(date(2024, 1, 1)), F.hash(skewed_id) % 900).alias("day"),
        when(skewed_id % 10 != 1, exp(xxhash64(skewed_id) % 300)).alias("a.b"),
    )
    table = Table(spark, str(tmp_path / "table"))
    table.save(df)
    cluster_table(table, columns, min_files=32)
    assert_rows(table.read(), collect_rows(df))
    clustered_pdf = read_with_file_paths(table)
    assert clustered_pdf.groupby("file").size().max() <= 2 * 9000 / 32
    assert all(
        mean_coverage(clustered_pdf, column, "file") <= most for column in columns
    )


def test_compaction_packs_files_to_target_size_and_skips_large_files(spark, tmp_path):
    def make_df(start: int, end: int, num_files: int, part: int):
        df = spark.range(start, end, numPartitions=num_files).select(
            xxhash64("id").alias("n")
        )
        return df.withColumn("part", lit(part).cast("tinyint"))

    table = Table(spark, str(tmp_path / "table"), partition_by=["part"])
    table.append(make_df(0, 5000, 1, part=1).unionByName(make_df(0, 10, 1, part=2)))
    untouched_files = set(table.read().inputFiles())
    table.append(make_df(5000, 11000, 12, part=1), arranged=True)
    rows_before = collect_rows(table.read())

    compact_table(table, file_bytes=17_500)
    assert (
        untouched_files < set(table.read().inputFiles()) and count_files(table) == 2 + 3
    )
    assert table.read().dtypes == [("n", "bigint"), ("part", "tinyint")]
    assert_rows(table.read(), rows_before)


def test_maintenance_discovers_all_tables_and_continues_after_a_corrupt_table(
    spark, tmp_path
):
    settings = Settings.under(str(tmp_path), "unused", date(2024, 1, 1))
    df = spark.range(40, numPartitions=4).withColumn("month", lit("01"))
    df.write.partitionBy("month").parquet(f"{settings.bronze}/written elsewhere")
    Table(spark, f"{settings.silver}/empty", ["month"]).save(df.limit(0))
    corrupt_dir = tmp_path / "bronze" / "broken"
    corrupt_dir.mkdir()
    # Deliberately corrupted.
    (corrupt_dir / "part-0.parquet").write_text("not Parquet")

    failed, compacted, empty = maintain_lake(spark, settings)
    assert failed.table_name == "broken" and failed.error
    assert compacted == ("bronze", "written elsewhere", 4, 1, (), 0, None)
    assert empty == ("silver", "empty", 0, 0, (), 0, None)
    partition_dir = f"{settings.bronze}/written elsewhere/month=01"
    assert_rows(spark.read.parquet(partition_dir), collect_rows(df.drop("month")))

    _, unchanged, _ = maintain_lake(spark, replace(settings, retention_days=0))
    assert (unchanged.files_before, unchanged.files_after) == (1, 1)
    assert len(spark.read.parquet(*unchanged.expired).inputFiles()) == 4
    assert unchanged.expired_bytes > 0


def test_strings_with_a_long_common_prefix_are_clustered_by_their_full_value(
    spark, extracts, tmp_path
):
    table = Table(spark, str(tmp_path / "table"))
    columns = ["catalog_url", "absolute_magnitude_h"]
    table.save(read_extract(spark, extracts, "stored_asteroids"))
    cluster_table(table, columns, min_files=16)
    assert all(
        mean_coverage(read_with_file_paths(table), column, "file") <= 0.5
        for column in columns
    )


def test_rewrites_can_run_one_partition_at_a_time(spark, tmp_path):
    df = spark.range(120, numPartitions=4).withColumn("part", col("id") % 3)
    table = Table(spark, str(tmp_path / "table"), partition_by=["part"])
    table.append(df, arranged=True)
    untouched_files = {
        file for file in table.read().inputFiles() if "/part=0/" not in file
    }
    cluster_table(table, ["id"], min_files=2, where="part = 0")
    assert (
        untouched_files < set(table.read().inputFiles()) and count_files(table) == 2 + 8
    )

    compact_table(table, files_per_rewrite=1)
    assert (
        count_files(table) == 3
        and len(list(tmp_path.glob("table/_replaced/*"))) == 1 + 3
    )
    assert_rows(table.read(), collect_rows(df))
