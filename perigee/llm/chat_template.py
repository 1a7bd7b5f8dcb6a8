"""The ChatML template, with escaping that prevents message text from injecting special tokens."""

import re
from urllib.parse import quote, unquote

START, END = "<|im_start|>", "<|im_end|>"

_MARKER_PREFIX = re.compile(r"<(\\*\|)")
_ESCAPED_MARKER_PREFIX = re.compile(r"<\\(\\*\|)")
_TURN = re.compile(f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Escape marker prefixes by inserting a backslash into every `<|`, `<\|`, `<\\|` and so on."""
    return _MARKER_PREFIX.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """Remove the backslashes inserted by `escape`."""
    return _ESCAPED_MARKER_PREFIX.sub(r"<\1", text)


def format_header(role: str) -> str:
    """Return the role line that follows a start marker, percent-encoding special characters."""
    return f"{quote(role)}\n"


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one unescaped `(role, text)` pair per turn."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]
