"""Search terms of a text: runs of ASCII digits and letters, lower-cased, and of all characters outside ASCII."""

from __future__ import annotations

import re

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_FOLDED = bytes(b if b >= 0x80 or b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(_FOLDED).split()


def term_places(text: bytes) -> list[tuple[int, int]]:
    """First byte and end of each term of ``terms`` in the text as it is."""
    return [m.span() for m in _TERM.finditer(text)]
