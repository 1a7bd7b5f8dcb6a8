"""Rule-based URL filtering using only built-in Spark functions.

Evaluating every rule against every URL would require a cross join. Instead, each rule is indexed
by one of the tokens that any matching URL must contain: the least frequent one among the URLs.
An equi-join on URL tokens finds candidate rules, and only their regular expressions are evaluated.

A pattern is a host, optionally followed by a path that starts with `/`:

- The host matches itself and all its subdomains, ignoring ASCII case.
- The path is a case-sensitive prefix match on the rest of the URL, including the query string.
- `*` matches any sequence of characters. In the host, it matches only within the host.
- `^` matches a token boundary, where a token is a run of ASCII letters and digits.
- A trailing `$` matches the end of the path.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    struct,
    translate,
    when,
)

from perigee.llm.corpus import unique_column_name
from perigee.operators.joins import join_aggregate
from perigee.session import materialise

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_BYTES = 32 << 20

_ROW_BYTES = 64
# Fallback join key for rules with no required token. It is added to every URL's tokens.
_ANY_URL = ""


class Rule(NamedTuple):
    """A URL pattern and its verdict. The matching rule with the highest priority applies."""

    pattern: str
    verdict: str
    priority: int = 0


def build_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame expected by `apply_url_rules`."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<pattern: string, verdict: string, priority: int>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url_column: str = "url",
    default: str = ALLOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` to each row.

    `rules` has the columns of `Rule`. Priority ties go to the longest pattern, then the verdict
    that sorts last (block over allow), then the pattern that sorts last. If no rule matches,
    `rule` is null and the verdict is `default`. Rules with a null pattern or verdict are ignored.

    A URL that is null or lacks `://` has an empty host and path. Duplicate rows are preserved, and
    each distinct URL is evaluated once. Existing columns with the four output names are replaced,
    and all others are preserved.
    """
    address_col = unique_column_name()
    best_rule_col = unique_column_name()
    pages = pages.withColumn(address_col, _address(col(url_column)))
    addresses = pages.select(col(address_col).alias("address")).distinct()
    tokens = array_append(array_distinct(_tokens(col("address"))), _ANY_URL)
    url_tokens = addresses.withColumn("token", explode(tokens))

    rules = rules.select(*Rule._fields).dropna(subset=["pattern", "verdict"]).distinct()
    estimated_bytes = rules.agg(
        F.sum(octet_length(concat("pattern", "verdict")) + _ROW_BYTES)
    ).first()[0]
    maybe_broadcast = (
        broadcast if (estimated_bytes or 0) <= max_broadcast_bytes else lambda df: df
    )
    rule_tokens = rules.withColumn("token", explode(_required_tokens(col("pattern"))))
    occurrences = url_tokens.join(
        maybe_broadcast(rule_tokens.select("token")), "token", "left_semi"
    )
    token_sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    rule_index = (
        rule_tokens.join(occurrences.groupBy("token").count(), "token", "left")
        .groupBy(*Rule._fields)
        .agg(F.min(token_sort_key)["token"].alias("token"))
        .withColumn("regex", _pattern_to_regex(col("pattern")))
    )

    candidates = url_tokens.join(
        maybe_broadcast(materialise(rule_index, "url-rules")), "token"
    )
    matches = candidates.filter(regexp_instr("address", "regex") > 0)
    precedence = struct("priority", length("pattern"), "verdict", "pattern")
    best_rules = (
        matches.groupBy("address")
        .agg(F.max(precedence))
        .toDF(address_col, best_rule_col)
    )
    columns = {
        "host": regexp_extract(address_col, "^[^/?#]*", 0),
        "path": regexp_extract(address_col, "^[^/?#]*([^?#]*)", 1),
        "rule": col(best_rule_col)["pattern"],
        "verdict": coalesce(col(best_rule_col)["verdict"], lit(default)),
    }
    joined = join_aggregate(pages, best_rules, [address_col], "left")
    return joined.withColumns(columns).drop(address_col, best_rule_col)


def _address(url: Column) -> Column:
    """Normalise a URL for matching: take the text after the first `://` and lower-case the host."""
    host, rest = (
        regexp_extract(url, "(?s)://([^/?#]*)(.*)", group) for group in (1, 2)
    )
    return concat_ws("", _ascii_lower(host), rest)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokens(address: Column) -> Column:
    return regexp_extract_all(_ascii_lower(address), lit("[a-z0-9]+"), 0)


def _required_tokens(pattern: Column) -> Column:
    """Extract the tokens that every URL matching the pattern must contain.

    Tokens next to a wildcard or at the open end of the path may be partial, so they are excluded.
    """
    expanded = when(pattern.contains("/"), concat(pattern, lit("*"))).otherwise(pattern)
    tokens = regexp_extract_all(
        _ascii_lower(expanded), lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0
    )
    return when(size(tokens) > 0, tokens).otherwise(array(lit(_ANY_URL)))


def _pattern_to_regex(pattern: Column) -> Column:
    def translate_part(part: Column, wildcard_regex: str) -> Column:
        escaped = regexp_replace(part, r"([\\.\[\]{}()+?|]|\$(?!\z))", r"\\$1")
        for symbol, replacement in (
            ("^", "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"),
            ("*", wildcard_regex),
            ("$", "(?![^?#])"),
        ):
            escaped = replace(escaped, lit(symbol), lit(replacement))
        return escaped

    host, path = (
        regexp_extract(pattern, "(?s)^([^/]*)(.*)", group) for group in (1, 2)
    )
    return concat(
        lit(r"(?s)^(?:[^/?#]*\.)?"),
        translate_part(_ascii_lower(host), "[^/?#]*"),
        lit("(?![^/?#])"),
        translate_part(path, ".*"),
    )
