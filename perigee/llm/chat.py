"""Format conversations for training as prefix trees, so that shared turns are computed once.

Conversations with a common prefix of turns form a tree with one node per turn. Each tree is
flattened depth first into one sequence that contains every node's tokens once. Position ids resume
from the parent at each branch, and each node lists the intervals its tokens may attend to, so the
model sees every conversation exactly as it would in a separate sequence.
"""

import re
from base64 import b64decode
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    lead,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tiktoken import Encoding

from perigee.llm.batches import Batches
from perigee.llm.chat_template import END, START, escape, format_header, parse, unescape
from perigee.llm.corpus import text_or_empty
from perigee.operators.joins import join_aggregate
from perigee.session import materialise

MAX_TREE_TOKENS = 32_768
BUNDLE_CONVERSATIONS = 32

TREE_SCHEMA = """
    tree_id bigint,
    token_ids array<int>,
    position_ids array<int>,
    loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, parent: int, conversations: int,
        attends: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: bigint, last_node: int>>"""

_CONVERSATION_SCHEMA = """
    conv_id bigint,
    tree_id bigint,
    formatted string,
    turns array<struct<role: string, text: string>>,
    loss_texts array<string>"""

# Pre-tokenization pattern that splits text before byte-level BPE merges are applied.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Very long whitespace or non-whitespace runs overflow the tokenizer's stack, so they are chunked.
_RUN_LIMIT = 10_000
_LONG_RUN = re.compile(rf"(\s{{{_RUN_LIMIT}}}|\S{{{_RUN_LIMIT}}})")
_ROWS_PER_BATCH = 64

Rows = Iterator[dict]
Turn = tuple[str, str]


def build_prefix_trees(
    turns: DataFrame,
    tokenizer_file: str | Path,
    *,
    loss_role: str = "assistant",
    loss_on_end_marker: bool = False,
    max_tokens: int = MAX_TREE_TOKENS,
    bundle_conversations: int = BUNDLE_CONVERSATIONS,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into one row per tree (`TREE_SCHEMA`).

    `tokenizer_file` is a byte-level vocabulary in `tiktoken` rank format; the template's two
    special tokens get the next free ids. The loss mask covers the text of `loss_role` turns. A
    node's `conversations` field counts the conversations that include it and is its loss weight.
    Intervals are half-open, and `attends` covers the node and its ancestors. `tree_id` is the
    minimum `conv_id` in the tree.

    A tree that would exceed `max_tokens`, or has well over `bundle_conversations` conversations, is
    split across rows that each repeat the shared turns. A single conversation is never split.

    Null roles and texts are treated as empty strings. Rows are ordered by `turn` (nulls last), then
    by role and text. Duplicate rows are kept, rows with a null `conv_id` are dropped, and other
    columns are ignored.
    """
    vocabulary = _Vocabulary(turns.sparkSession, tokenizer_file)

    def build_trees(conversations: Rows) -> Rows:
        tree, bundle = None, None
        for conversation in conversations:
            path = [(turn["role"], turn["text"]) for turn in conversation["turns"]]
            same_bundle = bundle == conversation["bundle"]
            bundle = conversation["bundle"]
            if not (
                same_bundle and tree.add(conversation["conv_id"], path, max_tokens)
            ):
                if tree:
                    yield tree.row()
                tree = _Tree(vocabulary, loss_role, loss_on_end_marker)
                tree.add(conversation["conv_id"], path, max_tokens)
        if tree:
            yield tree.row()

    # Sorting conversations by their turns gives a depth-first traversal of each tree.
    bundled = _bundle_conversations(turns, bundle_conversations).repartition("bundle")
    return _map_rows(
        bundled.sortWithinPartitions("bundle", "turns", "conv_id"),
        build_trees,
        TREE_SCHEMA,
    )


def decode_conversations(trees: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    The result has `conv_id`, `tree_id`, the `formatted` text, the `turns` parsed from it, and
    `loss_texts`: the unescaped text of each span covered by the loss mask.
    """
    vocabulary = _Vocabulary(trees.sparkSession, tokenizer_file)

    def decode_trees(rows: Rows) -> Rows:
        decode = vocabulary.tokenizer.decode
        for tree in rows:
            tokens = tree["token_ids"]
            mask = tree["loss_mask"]
            for conversation in tree["conversations"]:
                spans = tree["nodes"][conversation["last_node"]]["attends"]
                indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in spans]
                )
                ids, bounds = (
                    tokens[indices].tolist(),
                    np.flatnonzero(np.diff(mask[indices])) + 1,
                )
                formatted = decode(ids)
                loss_texts = (
                    decode(ids[a:b]).removesuffix(END) for a, b in bounds.reshape(-1, 2)
                )
                yield {
                    "conv_id": conversation["conv_id"],
                    "tree_id": tree["tree_id"],
                    "formatted": formatted,
                    "turns": parse(formatted),
                    "loss_texts": list(map(unescape, loss_texts)),
                }

    return _map_rows(trees.drop("position_ids"), decode_trees, _CONVERSATION_SCHEMA)


class _Vocabulary:
    """A tokenizer vocabulary that is broadcast once and parsed lazily by each task."""

    def __init__(self, spark: SparkSession, tokenizer_file: str | Path):
        self._ranks = spark.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    @cached_property
    def tokenizer(self) -> Encoding:
        lines = map(bytes.split, self._ranks.value.splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        markers = {START: max(ranks.values()) + 1, END: max(ranks.values()) + 2}
        return Encoding(
            "chat",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=markers,
        )

    def encode(self, turn: Turn) -> list[list[int]]:
        """Return the token ids of a turn's header, text and footer."""
        marker_id = self.tokenizer.encode_single_token
        tokenize = self._encode_text
        header = [marker_id(START), *tokenize(format_header(turn[0]))]
        footer = [marker_id(END), *tokenize("\n")]
        return [header, tokenize(escape(turn[1])), footer]

    def _encode_text(self, text: str) -> list[int]:
        chunks = _LONG_RUN.split(text) if len(text) > _RUN_LIMIT else [text]
        return list(chain.from_iterable(map(self.tokenizer.encode_ordinary, chunks)))


@dataclass
class _Node:
    start: int
    end: int
    parent: int | None
    attends: list[tuple[int, int]]
    conversations: int = 0


class _Tree:
    """A prefix tree built depth first. `_path` holds the latest conversation's turns and nodes."""

    def __init__(
        self, vocabulary: _Vocabulary, loss_role: str, loss_on_end_marker: bool
    ):
        self._vocabulary = vocabulary
        self._loss_role = loss_role
        self._loss_on_end_marker = loss_on_end_marker
        self._tokens = []
        self._positions = []
        self._mask = []
        self._nodes: list[_Node] = []
        self._path: list[tuple[Turn, int]] = []
        self._conversations: list[tuple[int, int]] = []

    def add(self, conv_id: int, turns: Sequence[Turn], max_tokens: int) -> bool:
        """Try to add a conversation and return whether it was added.

        A non-empty tree rejects a conversation that shares no prefix with it or whose new tokens
        would take it over `max_tokens`.
        """
        depth = 0
        while (
            depth < min(len(turns), len(self._path))
            and turns[depth] == self._path[depth][0]
        ):
            depth += 1
        if self._nodes and not depth:
            return False
        encoded = [self._vocabulary.encode(turn) for turn in turns[depth:]]
        num_new_tokens = sum(len(part) for parts in encoded for part in parts)
        if (
            self._nodes
            and num_new_tokens
            and len(self._tokens) + num_new_tokens > max_tokens
        ):
            return False

        del self._path[depth:]
        for turn, parts in zip(turns[depth:], encoded):
            self._append(turn, *parts)
        for _, node_index in self._path:
            self._nodes[node_index].conversations += 1
        self._conversations.append((conv_id, self._path[-1][1]))
        return True

    def row(self) -> dict:
        return {
            "tree_id": min(self._conversations)[0],
            "token_ids": self._tokens,
            "position_ids": self._positions,
            "loss_mask": self._mask,
            "nodes": list(map(vars, self._nodes)),
            "conversations": self._conversations,
        }

    def _append(
        self, turn: Turn, header: list[int], body: list[int], footer: list[int]
    ) -> None:
        start = len(self._tokens)
        self._tokens += header + body + footer
        end = len(self._tokens)
        parent = self._path[-1][1] if self._path else None
        if parent is None:
            position, attends = 0, [(start, end)]
        else:
            *earlier_spans, (prev_start, prev_end) = self._nodes[parent].attends
            position = self._positions[prev_end - 1] + 1
            tail = (
                [(prev_start, end)]
                if prev_end == start
                else [(prev_start, prev_end), (start, end)]
            )
            attends = earlier_spans + tail
        num_loss_tokens = (
            len(body) + self._loss_on_end_marker if turn[0] == self._loss_role else 0
        )
        self._mask += [False] * len(header) + [True] * num_loss_tokens
        self._mask += [False] * (end - len(self._mask))
        self._positions += range(position, position + end - start)
        self._path.append((turn, len(self._nodes)))
        self._nodes.append(_Node(start, end, parent, attends))


def _bundle_conversations(turns: DataFrame, bundle_size: int) -> DataFrame:
    """Collect each conversation's `turns` and assign a `bundle` key based on shared prefixes.

    A bundle normally holds all conversations with the same first turn. When more than `bundle_size`
    share a prefix, they are split by the next turn, so that a common system prompt or duplicated
    chat does not cause data skew.
    """
    rows = turns.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint").alias("conv_id"),
        struct(col("turn").isNull(), "turn").alias("place"),
        struct(*(text_or_empty(name).alias(name) for name in ("role", "text"))).alias(
            "content"
        ),
    )
    sorted_turns = sort_array(collect_list(struct("place", "content")))["content"]
    conversations = rows.groupBy("conv_id").agg(sorted_turns.alias("turns"))

    turn_window = Window.partitionBy("conv_id").orderBy("depth")
    turn_hashes = F.transform("turns", lambda turn, depth: xxhash64(depth, turn))
    hashed_turns = conversations.select(
        "conv_id", posexplode(turn_hashes).alias("depth", "step")
    )
    prefixes = hashed_turns.select(
        "conv_id",
        "depth",
        bit_xor("step").over(turn_window).alias("prefix"),
        coalesce(lead("step").over(turn_window), xxhash64("conv_id")).alias(
            "following"
        ),
    )
    prefixes = materialise(prefixes, "chat-prefixes")
    hot_prefixes = prefixes.groupBy("prefix").count().where(col("count") > bundle_size)
    salt = pmod("following", ceil(col("count") / bundle_size))
    bundles = (
        join_aggregate(prefixes, hot_prefixes, ["prefix"], "left")
        .where((col("depth") == 0) | col("count").isNotNull())
        .groupBy("conv_id")
        .agg(max_by(xxhash64("prefix", salt), "depth").alias("bundle"))
    )
    return conversations.join(bundles, "conv_id")


def _map_rows(
    df: DataFrame, transform: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Stream rows through `transform` as dicts, with primitive lists as NumPy arrays."""
    column_names = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_python(cell: pa.Scalar) -> object:
        is_flat_list = pa.types.is_list(cell.type) and pa.types.is_primitive(
            cell.type.value_type
        )
        return (
            cell.values.to_numpy(zero_copy_only=False) if is_flat_list else cell.as_py()
        )

    def iter_rows(batches: Batches) -> Rows:
        for batch in batches:
            for cells in zip(*batch.columns):
                yield dict(zip(column_names, map(to_python, cells)))

    def transform_batches(batches: Batches) -> Batches:
        output_rows = transform(iter_rows(batches))
        while rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(transform_batches, schema)
