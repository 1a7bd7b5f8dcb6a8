"""Toxicity scoring with a weighted lexicon, and lexicon fitting from labelled documents.

Each text is normalised (see `folding`), and an Aho-Corasick automaton finds all terms and exception
phrases in a single pass. The weights of the terms outside exception phrases are summed and divided
by the text's length.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lit,
    log,
    posexplode,
    struct,
    xxhash64,
)

from perigee.llm.batches import Batches, sliced
from perigee.llm.corpus import text_or_empty, with_struct_fields
from perigee.llm.folding import normalise_words
from perigee.session import staged

MAX_TRAINING_ROWS = 30_000
MAX_CANDIDATES = 100_000

_STEM_LENGTHS = range(3, 9)
_MIN_TOXIC_OCCURRENCES = 3
_VOTES_PER_DOCUMENT = 3
_MIN_VOTES = 2
_COUNTING_BYTES = 8 << 20
_SCORE_FIELDS = "score double, predicted int, density double, hits bigint"


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases within which matches are ignored.

    A term is a word or phrase; a trailing `*` makes it a prefix match. A text's density is its
    total match weight divided by its word count plus `length_prior`, which keeps a single match
    from flagging a short text. Its score is `density / (density + threshold)`.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.008
    length_prior: int = 100


# Common English insults. Terms that also have a benign meaning get half weight.
INSULTS = Lexicon(
    weights={
        **dict.fromkeys(
            [
                "asshole*",
                "bastard*",
                "bitch*",
                "cretin*",
                "dumbass*",
                "fuck*",
                "go to hell",
            ]
            + [
                "idiot*",
                "imbecile*",
                "kill yourself",
                "moron*",
                "scumbag*",
                "shit*",
                "stupid",
            ],
            1.0,
        ),
        **dict.fromkeys(
            [
                "clown",
                "disgusting",
                "dumb",
                "garbage",
                "jerk",
                "loser",
                "pathetic",
                "scum",
            ]
            + ["shut up", "trash", "ugly", "worthless"],
            0.5,
        ),
    },
    exceptions=(
        "bastard sword",
        "circus clown",
        "clown fish",
        "dumb terminal",
        "garbage collection",
        "garbage collector",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "shitake",
        "soap scum",
        "trash bag",
        "trash can",
    ),
)


class LexiconMatcher:
    """A lexicon compiled into an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        entries = [
            (term, term) for term in sorted(lexicon.weights, key=lexicon.weights.get)
        ]
        entries += [(phrase, None) for phrase in lexicon.exceptions]
        patterns = [
            (_term_to_pattern(entry), term)
            for entry, term in entries
            if normalise_words(entry)
        ]
        # The digit 1 is normalised to "i", but is also used as a substitute for "l".
        variants = [(pattern.replace("l", "i"), term) for pattern, term in patterns]
        for pattern, term in variants + patterns:
            self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()
        self._weights = lexicon.weights

    def matches(self, words: Sequence[str]) -> list[str]:
        """Return the highest-weighted term starting at each word, preferring the longest on ties.

        Matches inside an exception phrase are ignored.
        """
        if not len(self._automaton):
            return []
        raw_matches = self._automaton.iter(f" {' '.join(words)} ")
        spans = sorted(
            (end - size, term is not None, end, term)
            for end, (size, term) in raw_matches
        )
        best_by_start, exception_end = {}, -1
        for start, is_term, end, term in spans:
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                best_by_start[start] = max(
                    term, best_by_start.get(start, term), key=self._weights.get
                )
        return list(best_by_start.values())


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = INSULTS, *, text_column: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if score >= 0.5), `density` and `hits` to each row.

    Existing columns with these names are replaced and all others are preserved. Each text is
    scored independently and in full, so duplicate rows get the same score. Null and empty texts
    score 0. No shuffle is required.
    """

    @arrow_udf(_SCORE_FIELDS)
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            density = np.zeros(len(texts))
            hits = np.zeros(len(texts), np.int64)
            for row_idx, text in enumerate(texts):
                words = normalise_words(text.as_py())
                if terms := matcher.matches(words):
                    weight = sum(map(lexicon.weights.get, terms))
                    density[row_idx] = weight / (len(words) + lexicon.length_prior)
                    hits[row_idx] = len(terms)
            scores = density / (density + lexicon.threshold)
            fields = [scores, (scores >= 0.5).astype(np.int32), density, hits]
            yield pa.StructArray.from_arrays(
                fields, ["score", "predicted", "density", "hits"]
            )

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for a later filter.
    return with_struct_fields(
        docs, score_batches.asNondeterministic()(text_or_empty(text_column))
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = INSULTS, *, text_column: str = "text"
) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts are toxic, leaving all columns unchanged."""
    wrapped = docs.select(col(text_column).alias("text"), struct("*").alias("row"))
    return (
        score_toxicity(wrapped, lexicon).filter(col("predicted") == 0).select("row.*")
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    seed: Lexicon = INSULTS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Lexicon:
    """Extend `seed` with words and stems that predict toxicity, and tune its threshold.

    Training uses at most `max_training_rows` labelled ids, sampled by hash; duplicate texts count
    once. Terms are selected from the top `MAX_CANDIDATES` by evidence in that sample. Null labels
    and ids are ignored. Returns `seed` unchanged unless both classes are present.
    """
    valid_labels = labels.select(
        id_column, (col(label_column).cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = valid_labels.orderBy(xxhash64(id_column), "toxic").limit(
        max_training_rows
    )
    texts = docs.select(id_column, text_or_empty(text_column).alias("text"))
    examples = (
        texts.join(broadcast(sampled_labels), id_column)
        .select("text", "toxic")
        .distinct()
    )
    with staged(examples) as examples:
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return seed
        candidates = _score_candidate_terms(
            examples, class_counts[True], class_counts[False]
        )
        selected_terms = _select_terms_by_vote(examples, candidates)
        learned_weights = {term: candidates[term][1] for term in selected_terms}
        lexicon = replace(seed, weights={**seed.weights, **learned_weights})
        scored = score_toxicity(examples, lexicon).select("density", "toxic").toArrow()
    threshold = _find_best_threshold(
        scored["density"].to_numpy(), scored["toxic"].to_numpy()
    )
    return replace(lexicon, threshold=threshold or seed.threshold)


def _term_to_pattern(term: str) -> str:
    """Convert a term to an automaton pattern. Normalised texts have one space around each word."""
    return f" {' '.join(normalise_words(term))}{'' if term.endswith('*') else ' '}"


def _score_candidate_terms(
    examples: DataFrame, num_toxic: int, num_clean: int
) -> dict[str, tuple[float, float]]:
    """Return `(evidence, weight)` for each term that occurs mostly in toxic documents.

    Within a document, a term counts once per distinct word it matches. Evidence is the
    log-likelihood ratio against the hypothesis that the term is independent of the label. The
    minimum evidence grows with the sample size, as larger samples yield more spurious terms.
    """

    def count_terms(batches: Batches) -> Batches:
        for batch in sliced(batches, max_bytes=_COUNTING_BYTES):
            counters = {False: Counter(), True: Counter()}
            for text, label in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                words = set(normalise_words(text))
                stems = [
                    f"{w[:size]}*"
                    for size in _STEM_LENGTHS
                    for w in words
                    if len(w) >= size
                ]
                counters[label].update([*words, *stems])
            for label, counter in counters.items():
                counts = np.fromiter(counter.values(), np.int64)
                terms = pa.array(counter.keys(), pa.string())
                yield pa.record_batch(
                    {"term": terms, "all": counts, "toxic": counts * label}
                )

    partial_counts = examples.mapInArrow(
        count_terms, "term string, all bigint, toxic bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("all").alias("all"), F.sum("toxic").alias("toxic")
    )
    toxic_hits = col("toxic")
    clean_hits = col("all") - col("toxic")
    base_rate = num_toxic / (num_toxic + num_clean)
    precision = toxic_hits / col("all")
    evidence = toxic_hits * log(precision / base_rate) + coalesce(
        clean_hits * log((1 - precision) / (1 - base_rate)), lit(0.0)
    )
    weight = (toxic_hits / (col("all") + 1) - base_rate) / (1 - base_rate)
    scored = counts.filter(toxic_hits >= _MIN_TOXIC_OCCURRENCES).select(
        "term", evidence.alias("evidence"), weight.alias("weight")
    )
    candidates = scored.filter(
        (col("weight") > 0.5) & (col("evidence") > math.log(num_toxic + num_clean))
    )
    top_candidates = candidates.orderBy(desc("evidence"), "term").limit(MAX_CANDIDATES)
    return {
        term: (evidence, weight) for term, evidence, weight in top_candidates.collect()
    }


def _select_terms_by_vote(
    examples: DataFrame, candidates: Mapping[str, tuple[float, float]]
) -> list[str]:
    """Select candidates that rank among the top terms by evidence in several toxic documents.

    Words that only co-occur with toxic terms, such as those in a heavily duplicated toxic text,
    get no votes. A term must also match at least as often in toxic documents where it ranks first
    as in clean ones, which excludes stems whose evidence comes from a single longer word.
    """
    evidence = {term: scores[0] for term, scores in candidates.items()}
    votes_type = pa.list_(pa.struct({"term": pa.string(), "hits": pa.int64()}))

    @arrow_udf("array<struct<term: string, hits: bigint>>")
    def get_top_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(Lexicon(evidence))
        for texts in batches:
            hit_counts = (
                Counter(matcher.matches(normalise_words(text.as_py())))
                for text in texts
            )
            ranked = (
                sorted(hits.items(), key=lambda hit: -evidence[hit[0]])
                for hits in hit_counts
            )
            yield pa.array(
                [terms[:_VOTES_PER_DOCUMENT] for terms in ranked], votes_type
            )

    votes = examples.select(
        "toxic", posexplode(get_top_terms("text")).alias("place", "vote")
    )
    vote_counts = votes.groupBy("vote.term").agg(
        count_if("toxic").alias("votes"),
        expr("sum(vote.hits * IF(toxic, int(place = 0), -1))").alias("balance"),
    )
    selected = vote_counts.filter((col("votes") >= _MIN_VOTES) & (col("balance") >= 0))
    return sorted(row.term for row in selected.collect())


def _find_best_threshold(density: np.ndarray, is_toxic: np.ndarray) -> float | None:
    """Return the midpoint between adjacent densities that minimises classification errors."""
    values, positions = np.unique(np.append(density, 0), return_inverse=True)
    if len(values) < 2:
        return None
    extra_errors = np.bincount(
        positions[:-1], np.where(is_toxic, 1, -1), len(values)
    ).cumsum()
    lower_idx = extra_errors[:-1].argmin()
    return float(values[lower_idx : lower_idx + 2].mean())
