"""Words of letters, digits and non-ASCII characters, found in UTF-8 bytes."""

from __future__ import annotations

import re

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def find_terms(text: bytes) -> list[bytes]:
    """The words of ``text`` in order, repeats kept, A-Z lower-cased."""
    return WORD.findall(text.translate(LOWER))
