"""Tests for consistent hashing with bounded loads: balance, resharding, co-location and slots."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, length, lit

from perigee.llm.corpus import read_table
from perigee.llm.queries import document_shards
from perigee.llm.sharding import HashRing, assign_shards, write_shards
from tests.compare import assert_rows, collect_rows
from tests.llm.samples import documents, edge_case_rows


def assign_shards_by_text(docs, num_shards, **options):
    return assign_shards(docs, num_shards, key=col("text"), weight=lit(1), **options)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == [*range(len(slots))] for slots in slots_by_shard.values()
    )


def test_keys_overflow_clockwise_only_when_shard_is_full():
    ring = HashRing(5, virtual_nodes=4)
    weights = dict.fromkeys(range(1000), 1)
    assignments = ring.place(weights, 1000, capacity=220)
    loads = Counter(assignments.values())
    assert max(loads.values()) == 220
    for arc, shard in assignments.items():
        ring_order = list(ring.clockwise(arc / 1000))
        assert all(
            loads[skipped] == 220 for skipped in ring_order[: ring_order.index(shard)]
        )


def test_adding_a_shard_reassigns_few_rows(spark):
    docs = documents(spark, [(n, f"text {n}") for n in range(9000)])
    before, after = (
        dict(assign_shards_by_text(docs, n).select("doc_id", "shard").collect())
        for n in (8, 9)
    )
    assert set(Counter(before.values()).values()) == {1125}
    assert set(Counter(after.values()).values()) == {1000}
    assert sum(before[n] != after[n] for n in before) < 1.5 * 1000


@pytest.mark.parametrize(
    "hot_id", [lambda n: n, lambda n: 7], ids=["copies", "one repeated row"]
)
def test_hot_key_is_split_across_shards(spark, hot_id):
    rows = [
        (hot_id(n), "hot") if n % 3 == 0 else (n, f"text {n // 6}") for n in range(6000)
    ]
    sharded = assign_shards_by_text(documents(spark, rows), 8).collect()
    assert max(Counter(row.shard for row in sharded).values()) <= 752
    cold_key_assignments = {
        (row.text, row.shard) for row in sharded if row.text != "hot"
    }
    assert len(cold_key_assignments) == 1000
    assert_contiguous_slots(sharded)


def test_edge_case_rows_are_preserved_and_written(spark, tmp_path):
    docs = documents(spark, edge_case_rows()).withColumn("slot", lit("replaced"))
    sharded = assign_shards(docs, 3, key=col("text"), weight=length("text") - 2)
    assert_rows(sharded.drop("shard", "slot"), collect_rows(docs.drop("slot")))
    assert_contiguous_slots(sharded.collect())
    write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).select(sharded.columns)
    assert_rows(written, collect_rows(sharded))
    assert assign_shards_by_text(documents(spark, []), 3).isEmpty()


def test_query_balances_bytes_and_colocates_identical_texts(spark, extracts):
    texts = dict(
        read_table(spark, extracts, "documents").select("doc_id", "text").collect()
    )
    rows = document_shards(spark, extracts).collect()
    loads = Counter()
    for row in rows:
        text_bytes = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        loads[row.shard] += row.size
    assert len(rows) == len(texts) and sorted(loads) == [*range(8)]
    assert max(loads.values()) < 1.01 * min(loads.values())
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_contiguous_slots(rows)
