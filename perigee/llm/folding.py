"""Normalise obfuscated spellings, such as homoglyphs and leetspeak, for word list matching."""

import re
import unicodedata

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "АаΑα",
    "b": "ВвЬΒβ",
    "c": "СсϹϲ",
    "d": "ԁ",
    "e": "ЕеΕε",
    "h": "НнһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "ӏ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "q": "ԛ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ѵν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}

# Leetspeak digits and symbols, keyed by the letter they replace.
SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1",
    "o": "0",
    "s": "5$",
    "t": "7",
}

_COMBINING_MARKS = range(0x300, 0x370)
_LEET_CHAR = re.compile(r"[0-9@$!]")
# Standalone numbers are not leetspeak, and "!" only counts as a letter inside a word.
_NUMBER = re.compile(r"(?<![\w@$])[0-9@$]++(?!!?\w)")
_INNER_EXCLAMATION = re.compile(r"(?<=\w)!(?=\w)")


class _CharacterFoldTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first lookup."""

    def __init__(self):
        super().__init__()
        for table in (HOMOGLYPHS, SUBSTITUTIONS):
            self.update(
                {ord(char): letter for letter, chars in table.items() for char in chars}
            )

    def __missing__(self, code: int) -> str:
        character = chr(code)
        category = unicodedata.category(character)
        if category == "Cf" or code in _COMBINING_MARKS:
            self[code] = ""
        else:
            self[code] = character.lower() if category[0] in "LMN" else " "
        return self[code]


_FOLD_TABLE = _CharacterFoldTable()


def normalise_words(text: str) -> list[str]:
    """Split text into lowercase words, replacing homoglyphs and leetspeak with Latin letters.

    Full-width and styled letters are NFKC-normalised, and invisible characters and leftover
    combining marks are removed. Accented letters are preserved because they distinguish words.
    """
    text = unicodedata.normalize("NFKC", text)
    if _LEET_CHAR.search(text):
        text = _INNER_EXCLAMATION.sub("i", _NUMBER.sub(" ", text))
    return text.translate(_FOLD_TABLE).split()
