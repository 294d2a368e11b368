"""Searching texts for many phrases at once with an Aho-Corasick automaton.

Phrases and texts are compared as words of ASCII letters, digits and characters beyond ASCII,
without ASCII case: everything else only separates words. Texts are held as one character per
UTF-8 byte, which leaves matches unchanged and needs no decoding.
"""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable, Iterator

import ahocorasick

from millwatch.llm.text import ALPHANUMERIC, LOWER

_FOLDED = bytes(int(LOWER[i]) if ALPHANUMERIC[i] else 32 for i in range(256))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split_words(text: str | None) -> list[bytes]:
    """Words of a text in lower case; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(_FOLDED).split()


def join_words(words: Iterable[bytes]) -> str:
    """Words with one space before and after each."""
    return f" {b' '.join(words).decode('latin-1')} "


class PhraseIndex:
    """An automaton over phrases of words, each with a value."""

    def __init__(self, phrases: Iterable[tuple[tuple[bytes, ...], Hashable]]):
        """Phrases without words are left out; of equal phrases the last value counts."""
        self._automaton = ahocorasick.Automaton()
        for words, value in phrases:
            if words:
                self._automaton.add_word(join_words(words), (len(words), value))
        self._empty = not len(self._automaton)
        if not self._empty:
            self._automaton.make_automaton()

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, Hashable]]:
        """Every place where a phrase's words stand in a row, in order of their ends: first
        word, word after the last, and the phrase's value."""
        if self._empty or not words:
            return
        text = join_words(words)
        seen, end_word = 0, -1
        for end, (length, value) in self._automaton.iter(text):
            end_word += text.count(" ", seen, end + 1)
            seen = end + 1
            yield end_word - length, end_word, value


def word_spans(text: str, spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in the original text of ranges of its words (ascending, not overlapping)."""
    data = text.encode("utf-8", "replace")
    bounds = [m.span() for m in _WORD.finditer(data.translate(bytes(LOWER.tolist())))]
    out, at_byte, at_char = [], 0, 0
    for first, last in spans:
        pair = []
        for byte in (bounds[first][0], bounds[last - 1][1]):
            at_char += len(data[at_byte:byte].decode("utf-8", "replace"))
            at_byte = byte
            pair.append(at_char)
        out.append((pair[0], pair[1]))
    return out
