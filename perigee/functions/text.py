"""Strict parsers for ID, numeric and JSON strings, and helpers for masking access tokens."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    try_url_decode,
    when,
)

from perigee.functions.names import ColumnOrName, as_column

# Valid ID and number formats. Leading and trailing spaces are allowed.
_ID_PATTERN = r"\A *[0-9]{1,18} *\z"
_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"

# The access token query parameter and the placeholder stored instead of its value.
TOKEN_PARAMETER = "api_key"
TOKEN_MASK = "***"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def is_valid_id(text: ColumnOrName) -> Column:
    """Check whether the string consists of 1 to 18 digits. Return false for null."""
    return as_column(text).rlike(_ID_PATTERN).eqNullSafe(True)


def try_parse_id(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 digits as a bigint. Return null for any other input."""
    return when(is_valid_id(text), as_column(text).try_cast("bigint"))


def try_parse_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a finite double. Return null for `NaN`, `1,5`, etc."""
    text = as_column(text)
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_json_object(
    text: ColumnOrName,
    fields: str,
    transform_fn: Callable[[Column], Column] = lambda parsed: parsed,
) -> Column:
    """Parse exactly one JSON object with the given DDL `fields`. Return null for any other input.

    `from_json` ignores trailing content after the first value. To detect it, the input is wrapped
    in an array ending in a sentinel, which is the second element only if there is no such content.
    `transform_fn` can reference the parsed object multiple times without parsing it again.
    """
    text = as_column(text)
    sentinel = octet_length(text).cast("string")
    wrapped = concat(lit('{"items":['), text, lit(',{"_end":'), sentinel, lit("}]}"))
    schema = f"items array<struct<{fields}, _end string>>, unparsed string"

    def extract_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        first_item = get(items, 0)
        is_fully_parsed = parsed["unparsed"].isNull() & (
            get(items, 1)["_end"] == sentinel
        )
        return when(
            is_fully_parsed & (size(items) == 2) & first_item.isNotNull(),
            transform_fn(first_item),
        )

    return transform(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_if_valid
    )[0]


def mask_url(url: ColumnOrName) -> Column:
    """Mask the value of every access token parameter in the URL."""
    return regexp_replace(
        url, f"{TOKEN_PARAMETER}=[^&]*", f"{TOKEN_PARAMETER}={TOKEN_MASK}"
    )


def mask_body(body: ColumnOrName, url: ColumnOrName) -> Column:
    """Mask the request's access tokens in the response body, since error pages often echo them."""
    raw_tokens = regexp_extract_all(url, lit(f"{TOKEN_PARAMETER}=([^&#]+)"))
    decoded_tokens = array_compact(
        transform(raw_tokens, lambda token: try_url_decode(token))
    )
    masked_body = regexp_replace(
        body, rf"""{TOKEN_PARAMETER}=[^&\s"'<>\\]*""", f"{TOKEN_PARAMETER}={TOKEN_MASK}"
    )
    return aggregate(
        array_union(raw_tokens, decoded_tokens),
        masked_body,
        lambda acc, token: replace(acc, token, lit(TOKEN_MASK)),
    )
