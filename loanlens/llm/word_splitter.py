"""Split text into words exactly as tiktoken does, since it does not expose its pre-tokenizer.

The ``regex`` module supports the same patterns but may use a different Unicode version, so the two
can disagree on whether recently added characters are letters or numbers.
"""

from __future__ import annotations

import re
import sys
from functools import cache

import regex
import tiktoken

# Placeholders that all Unicode versions classify alike: one per character class, and one in none.
_CLASS_PLACEHOLDERS = {r"\p{L}": "é", r"\p{N}": "²", r"\s": "\t"}
_OTHER_PLACEHOLDER = "§"


@cache
def _find_mismatched_code_points() -> dict[int, str]:
    """Map code points that ``regex`` classifies differently to a placeholder of tiktoken's class."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_level_kwargs = {
        "mergeable_ranks": {bytes([n]): n for n in range(256)},
        "special_tokens": {},
    }
    regex_only, tiktoken_only = {}, {}
    for pattern, placeholder in _CLASS_PLACEHOLDERS.items():
        encoding = tiktoken.Encoding(
            "members", pat_str=f"{pattern}+", **byte_level_kwargs
        )
        tiktoken_chars = set(encoding.decode(encoding.encode_ordinary(all_chars)))
        regex_chars = set(regex.findall(pattern, all_chars))
        regex_only |= dict.fromkeys(
            map(ord, regex_chars - tiktoken_chars), _OTHER_PLACEHOLDER
        )
        tiktoken_only |= dict.fromkeys(
            map(ord, tiktoken_chars - regex_chars), placeholder
        )
    return regex_only | tiktoken_only


class WordSplitter:
    """Split text by a pattern, using tiktoken's letter, number and whitespace classes."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._disputed = _find_mismatched_code_points()
        first_mismatch = chr(min(self._disputed, default=sys.maxunicode))
        self._suspects = re.compile(
            f"[{re.escape(first_mismatch)}-{chr(sys.maxunicode)}]"
        )

    def split(self, text: str) -> list[str]:
        """Split ``text``, substituting placeholders for mismatched characters while matching."""
        if text.isascii() or self._disputed.keys().isdisjoint(self._suspects_in(text)):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(text.translate(self._disputed))
        return [text[match.start() : match.end()] for match in matches]

    def _suspects_in(self, text: str) -> map:
        return map(ord, set(self._suspects.findall(text)))
