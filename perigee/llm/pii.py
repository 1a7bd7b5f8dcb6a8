"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each kind of PII has a pattern, a validation rule and an integer encoding of its valid values. The
integer goes through a keyed Feistel permutation and is rendered in the original format. Pseudonyms
are therefore valid values themselves, equal values get equal pseudonyms in every document without a
lookup table, and distinct values never collide. Anyone with the key can reverse the mapping.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8

from perigee.llm.corpus import unique_column_name
from perigee.llm.feistel import derange

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH = f"(?:{'|'.join(_MONTHS)})"

# The formats of each kind of PII. If several match at one position, the first valid match is used.
PATTERNS = {
    "email": r"[A-Za-z0-9][\w.%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "iban": r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"
    ),
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "date": (
        r"\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4}"
        rf"|{_MONTH} \d{{1,2}}, \d{{4}}|\d{{1,2}} {_MONTH} \d{{4}}"
    ),
}

# A match cannot start or end inside a word or a longer number, but a time may follow a date.
_START = r"(?<![A-Za-z0-9])(?<!\d\.)"
_END = r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"
_REGEX_BY_KIND = {
    kind: re.compile(f"(?:{pattern}){_END}", re.ASCII)
    for kind, pattern in PATTERNS.items()
}
_ANY_PII_REGEX = re.compile(
    f"{_START}(?:{'|'.join(PATTERNS.values())}){_END}", re.ASCII
)
# Prefilter: every match contains a digit or "@" within `_CLUE_REACH` characters of its start.
_CLUE, _CLUE_REACH = re.compile(r"[0-9@]"), 64

_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "counts": pa.struct(dict.fromkeys(PATTERNS, pa.int64()))}
)

# Maps (value, domain size, tweak) to a pseudonym in the same domain. The tweak names the PII kind.
Cipher = Callable[[int, int, str], int]


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    *,
    text_column: str = "text",
    counts_column: str | None = "pii",
    inverse: bool = False,
) -> DataFrame:
    """Replace PII in the texts, and add a struct column with the replacement count of each kind.

    Values that fail validation, such as a card number with a wrong check digit, are left unchanged.
    So are null and empty texts, which get counts of 0. Long texts are not truncated, every row is
    kept, and there is no shuffle. Other columns are preserved, but an existing `counts_column` is
    overwritten. With `inverse`, pseudonyms made with the same key are restored to their originals.
    """
    if not key:
        raise ValueError("The key must not be empty")
    counts_schema = ", ".join(f"{kind}: bigint" for kind in PATTERNS)

    @arrow_udf(f"text string, counts struct<{counts_schema}>")
    def pseudonymise_udf(texts: pa.Array) -> pa.Array:
        def build_result(text: str | None) -> dict:
            rewritten, counts = pseudonymise_text(text or "", key, inverse)
            # Return null for unchanged text to avoid serialising it back to the JVM.
            counts_by_kind = {kind: counts[kind] for kind in PATTERNS}
            return {"text": rewritten if counts else None, "counts": counts_by_kind}

        return pa.array([build_result(text.as_py()) for text in texts], _RESULT_TYPE)

    result_column = unique_column_name()
    columns = {text_column: coalesce(col(result_column)["text"], text_column)}
    if counts_column:
        columns[counts_column] = col(result_column)["counts"]
    result_df = docs.withColumn(
        result_column, pseudonymise_udf(make_valid_utf8(text_column))
    )
    return result_df.withColumns(columns).drop(result_column)


def pseudonymise_text(
    text: str, key: bytes, inverse: bool = False
) -> tuple[str, Counter]:
    """Return the text with its PII replaced, and the replacement counts by kind."""

    def cipher(value: int, domain_size: int, tweak: str) -> int:
        return derange(value, domain_size, key, tweak, inverse)

    segments = []
    counts = Counter()
    last_end = 0
    search_start = 0
    while prefilter_match := _CLUE.search(text, search_start):
        candidate = _ANY_PII_REGEX.search(
            text, max(search_start, prefilter_match.start() - _CLUE_REACH)
        )
        if not candidate:
            break
        search_start = candidate.start() + 1
        for kind, pattern in _REGEX_BY_KIND.items():
            match = pattern.match(text, candidate.start())
            if match and (pseudonym := _PSEUDONYMISERS[kind](match[0], cipher)):
                segments += [text[last_end : match.start()], pseudonym]
                counts[kind] += 1
                last_end = search_start = match.end()
                break
    return "".join([*segments, text[last_end:]]), counts


def _permute_preserving_format(value: str, cipher: Cipher, tweak: str) -> str:
    """Encrypt a string, preserving each character's class (digit, lowercase or uppercase)."""
    alphabets = [next((a for a in _ALPHABETS if char in a), char) for char in value]
    indices = [alphabet.index(char) for alphabet, char in zip(alphabets, value)]
    permuted_indices = _permute_mixed_radix(
        indices, list(map(len, alphabets)), cipher, tweak
    )
    return "".join(
        alphabet[index] for alphabet, index in zip(alphabets, permuted_indices)
    )


def _permute_mixed_radix(
    digits: Sequence[int], radixes: Sequence[int], cipher: Cipher, tweak: str
) -> list[int]:
    """Apply the cipher to a number given as mixed-radix digits, and return the result's digits."""
    number = 0
    for digit, radix in zip(digits, radixes):
        number = number * radix + digit
    number = cipher(number, math.prod(radixes), tweak)
    permuted_digits = []
    for radix in reversed(radixes):
        number, digit = divmod(number, radix)
        permuted_digits.append(digit)
    return permuted_digits[::-1]


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_separators(stripped: str, template: str) -> str:
    """Insert the separators of `template` into `stripped` at their original positions."""
    chars = iter(stripped)
    return "".join(next(chars) if char.isalnum() else char for char in template)


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(product // 10 + product % 10 for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in f'{account}{country}00')) % 97:02}"


def _pseudonymise_email(value: str, cipher: Cipher) -> str:
    prefix, _, tld = value.rpartition(".")
    return f"{_permute_preserving_format(prefix, cipher, 'email')}.{tld}"


def _pseudonymise_iban(value: str, cipher: Cipher) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = _strip_separators(value[4:])
    if len(account) < 11 or check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_preserving_format(account, cipher, f"iban {country}")
    return _restore_separators(
        country + _iban_check_digits(country, account) + account, value
    )


def _pseudonymise_card(value: str, cipher: Cipher) -> str | None:
    """Pseudonymise a card number, preserving the first digit, which identifies the network."""
    digits = _strip_separators(value)
    if digits[0] not in "23456" or digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_preserving_format(
        digits[1:-1], cipher, f"card {digits[0]}"
    )
    return _restore_separators(payload + _luhn_check_digit(payload), value)


def _pseudonymise_ssn(value: str, cipher: Cipher) -> str | None:
    """Pseudonymise an SSN. No part may be zero, and areas 666 and 900-999 are never issued."""
    area, group, serial = map(int, value.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    indices = [area - 1 - (area > 666), group - 1, serial - 1]
    area, group, serial = (
        n + 1 for n in _permute_mixed_radix(indices, [898, 99, 9999], cipher, "ssn")
    )
    return f"{area + (area >= 666):03}-{group:02}-{serial:04}"


def _pseudonymise_phone(value: str, cipher: Cipher) -> str:
    """Pseudonymise a phone number.

    Preserves a leading 1 before ten digits, or the first two digits for other country codes.
    """
    digits = _strip_separators(value)
    is_north_american = not value.startswith("+") or (
        digits[0] == "1" and len(digits) == 11
    )
    prefix_len = len(digits) - 10 if is_north_american else 2
    return _restore_separators(
        digits[:prefix_len]
        + _permute_preserving_format(digits[prefix_len:], cipher, "phone"),
        value,
    )


def _pseudonymise_ip(value: str, cipher: Cipher) -> str | None:
    octets = value.split(".")
    if any(int(octet) > 255 or octet != str(int(octet)) for octet in octets):
        return None
    return ".".join(
        map(str, _permute_mixed_radix(list(map(int, octets)), [256] * 4, cipher, "ip"))
    )


def _pseudonymise_date(value: str, cipher: Cipher) -> str | None:
    """Pseudonymise a date, preserving its format.

    Dates ending in the year are parsed as month-first if they start with a month name or use
    slashes, and as day-first otherwise.
    """
    fields = re.findall(r"\w+", value)
    is_month_first = fields[0] in _MONTHS or "/" in value
    field_order = (
        "ymd" if re.match(r"\d{4}", value) else "mdy" if is_month_first else "dmy"
    )
    parts = {
        p: _MONTHS.index(f) + 1 if f in _MONTHS else int(f)
        for p, f in zip(field_order, fields)
    }
    try:
        parsed_date = date(parts["y"], parts["m"], parts["d"])
    except ValueError:
        return None
    if not FIRST_DATE <= parsed_date <= LAST_DATE:
        return None
    permuted_offset = cipher(
        (parsed_date - FIRST_DATE).days, (LAST_DATE - FIRST_DATE).days + 1, "date"
    )
    parts = dict(
        zip(
            "ymd",
            date.fromordinal(FIRST_DATE.toordinal() + permuted_offset).timetuple(),
        )
    )
    pad_width = 1 if any(len(field) == 1 or field in _MONTHS for field in fields) else 2
    formatted_fields = (
        _MONTHS[parts[part] - 1] if field in _MONTHS else f"{parts[part]:0{pad_width}}"
        for part, field in zip(field_order, fields)
    )
    return re.sub(r"\w+", lambda _: next(formatted_fields), value)


_PSEUDONYMISERS = {
    "email": _pseudonymise_email,
    "iban": _pseudonymise_iban,
    "card": _pseudonymise_card,
    "ssn": _pseudonymise_ssn,
    "phone": _pseudonymise_phone,
    "ip": _pseudonymise_ip,
    "date": _pseudonymise_date,
}
