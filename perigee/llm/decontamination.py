"""Find benchmark text in a corpus by spaced seeds, in built-in functions only.

Exact n-grams miss a passage in which every few words one was changed. A spaced seed hashes only
some positions of a stretch of words, so it survives changes at the others. Benchmark and corpus
are hashed with the same masks and joined on the hashes, and the words around each hit are then
compared one by one.

Words are runs of letters and digits in lower case. An *overlap* is `window` consecutive positions
at which a document and an item agree but for at most `substitutions`; positions beyond the end of
either count as differing. An item too short for that overlaps where all its words agree, and one
shorter than every mask is too unspecific to look for.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from perigee.llm.corpus import document_key, text_or_empty, unique_column_name
from perigee.operators.joins import join_aggregate
from perigee.session import materialise

# The benchmark is indexed in parts of at most about so many seeds of some 250 bytes. Each part is
# broadcast for one pass over the corpus, which is thus never shuffled.
SEEDS_PER_PASS = 1_000_000
# Up to so many contaminated documents are dropped without a shuffle of the clean ones.
MAX_BROADCAST_KEYS = 1_000_000

_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """What counts as an overlap, and the masks that find it: `1` is hashed and `0` ignored.

    The masks must be lossless: wherever the substitutions fall in a window, some mask must fit
    between them. Masks that could miss an overlap are refused with a `ValueError`.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1111011", "111010011")

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 31:
            raise ValueError("Expected 0 <= substitutions < window <= 31")
        for mask in self.masks:
            if (
                set(mask) - {"0", "1"}
                or mask[:1] + mask[-1:] != "11"
                or len(mask) > self.window
            ):
                raise ValueError(
                    f"{mask!r} is not ones and zeros between ones, within the window"
                )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"The masks miss substitutions at the positions {changed}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The positions that each mask hashes."""
        return [
            [at for at, sign in enumerate(mask) if sign == "1"] for mask in self.masks
        ]

    @property
    def margin(self) -> int:
        """How far before a seed a window that contains it can start."""
        return self.window - min(map(len, self.masks))


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    seeds_per_pass: int = SEEDS_PER_PASS,
) -> DataFrame:
    """One row per input row: its id, `contaminated`, `item_ids`, `overlap_words` and `spans`.

    `benchmark` has `item_id` and `text`. `spans` are the merged overlaps, as word positions from 0
    that exclude their ends. A passage that many items share is credited to the least of their ids.

    Null and empty texts overlap nothing, on either side, and long texts are searched whole. Rows
    with a repeated or null id are judged by their own text. Other columns are ignored.
    """
    overlaps = _find_overlaps(
        docs, benchmark, seeds, id_column, text_column, seeds_per_pass
    )
    in_order = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    is_new = coalesce(col("start") > reached, lit(True)).cast("int")
    spans = (
        overlaps.distinct()
        .withColumn("is_new", is_new)
        .withColumn("span", F.sum("is_new").over(in_order))
        .groupBy("key", "span")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "words"
            ),
            collect_set("item_id").alias("item_ids"),
        )
    )
    found = spans.groupBy("key").agg(
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
        F.sum(col("words.end") - col("words.start")).alias("overlap_words"),
        sort_array(collect_list("words")).alias("spans"),
    )
    keys = docs.select(document_key(id_column, text_column).alias("key"))
    return join_aggregate(keys, found, ["key"], "left").select(
        col("key.id").alias(id_column),
        col("spans").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("overlap_words", lit(0)).alias("overlap_words"),
        coalesce("spans", array()).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    seeds_per_pass: int = SEEDS_PER_PASS,
) -> DataFrame:
    """The rows that `contamination` finds clean, with all their columns."""
    key = unique_column_name()
    overlaps = _find_overlaps(
        docs, benchmark, seeds, id_column, text_column, seeds_per_pass
    )
    dirty = overlaps.select(col("key").alias(key)).distinct()
    if dirty.count() <= MAX_BROADCAST_KEYS:
        dirty = broadcast(dirty)
    keyed = docs.withColumn(key, document_key(id_column, text_column))
    return join_aggregate(keyed, dirty, [key], "left_anti").drop(key)


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds,
    id_column: str,
    text_column: str,
    seeds_per_pass: int,
) -> DataFrame:
    """Verified hits: the document's `key`, the `item_id`, and the words from `start` to `end`."""
    items = _generate_seeds(benchmark, col("item_id"), "text", seeds, padding=1)
    needed = least("length", lit(seeds.window - seeds.substitutions)).alias("needed")
    index = items.groupBy("seed", col("around").alias("expected"), needed)
    index = materialise(index.agg(F.min("key").alias("item_id")), "benchmark-seeds")
    passes = max(1, math.ceil(index.count() / seeds_per_pass))

    corpus = _generate_seeds(
        docs, document_key(id_column, text_column), text_column, seeds, padding=0
    )
    own_pass = pmod(xxhash64("seed", "expected"), lit(passes))
    hits = (
        corpus.join(broadcast(index.filter(own_pass == n)), "seed")
        for n in range(passes)
    )
    verified = (materialise(_verify_hits(part, seeds), "overlaps") for part in hits)
    return reduce(DataFrame.union, verified)


def _generate_seeds(
    texts: DataFrame, key: Column, text_column: str, seeds: SpacedSeeds, padding: int
) -> DataFrame:
    """A row per position and mask: the `seed`, and the hashes of the words `around` it.

    The two sides pad their texts differently, so that padding never agrees. Generated code cuts
    out the surroundings only for the rows that the join lets through.
    """
    words = regexp_extract_all(lower(text_or_empty(text_column)), lit(_WORD), 0)
    before, after = (
        array_repeat(lit(padding).cast("bigint"), size)
        for size in (seeds.margin, seeds.window)
    )
    hashes = concat(before, transform(words, lambda word: xxhash64(word)), after)
    hashed = texts.select(key.alias("key"), hashes.alias("hashes"))

    length = F.size("hashes") - seeds.margin - seeds.window
    last = length - min(map(len, seeds.masks))
    placed = hashed.withColumn("at", explode(when(last >= 0, sequence(lit(0), last))))
    first = col("at") + seeds.margin
    masked = [
        xxhash64(lit(number), *(get("hashes", first + offset) for offset in offsets))
        for number, offsets in enumerate(seeds.offsets)
    ]
    return placed.withColumn("seed", explode(array(*masked))).select(
        "key",
        "seed",
        length.alias("length"),
        (col("at") - seeds.margin).alias("origin"),
        F.slice("hashes", col("at") + 1, seeds.margin + seeds.window).alias("around"),
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep the hits that lie in an overlap, from its first agreeing word to its last."""
    agreements = (
        when(col("around")[at] == col("expected")[at], 1 << at)
        .otherwise(0)
        .cast("bigint")
        for at in range(seeds.margin + seeds.window)
    )
    hits = hits.withColumn("agreeing", reduce(Column.bitwiseOR, agreements))
    windows = (
        col("agreeing").bitwiseAND((2**seeds.window - 1) << shift)
        for shift in range(seeds.margin + 1)
    )
    full = (
        when(bit_count(bits) >= col("needed"), bits).otherwise(0) for bits in windows
    )
    # A generator keeps the optimiser from copying the comparison into each window of the filter.
    hits = hits.withColumn("bits", explode(array(reduce(Column.bitwiseOR, full))))
    bits = col("bits")
    return hits.filter(bits != 0).select(
        "key",
        "item_id",
        (col("origin") + bit_count(bits.bitwiseAND(-bits) - 1)).alias("start"),
        (col("origin") + F.length(F.bin(bits))).alias("end"),
    )
