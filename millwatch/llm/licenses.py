"""Licence scan: which licences a text names, and how freely they let it be reused.

One Aho-Corasick automaton finds licence notices and identifier tags. What follows a tag is
read as an expression of licence names joined by AND, OR and WITH, with parentheses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from millwatch.llm.phrases import PhraseIndex, split_words, word_spans

#: Notices whose places are counted: words and label.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under the apache license version 2": "apache-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license as published by the free software foundation version 2": "gpl-2",
    "gnu general public license as published by the free software foundation either version 2": "gpl-2",
    "version 2 of the gnu general public license": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license as published by the free software foundation version 3": "gpl-3",
    "gnu general public license as published by the free software foundation either version 3": "gpl-3",
    "version 3 of the gnu general public license": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "mozilla public license v 2": "mpl-2",
    "eclipse public license": "epl",
    "boost software license version 1": "bsl-1",
    "sil open font license": "ofl",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by 4": "cc-by",
    "cc0 1": "cc0",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
_LATER = r"(-only|-or-later|\+)?"
#: Labels of the licence identifiers in common use, each by the pattern of the whole identifier.
IDENTIFIERS = {
    r"mit(-0)?": "mit",
    r"apache-2\.0": "apache-2",
    r"0bsd|bsd-[1-4]-clause(-[a-z-]+)?": "bsd",
    r"isc": "isc",
    r"zlib": "zlib",
    r"bsl-1\.0": "bsl-1",
    rf"gpl-2\.0{_LATER}": "gpl-2",
    rf"gpl-3\.0{_LATER}": "gpl-3",
    rf"lgpl-(2\.0|2\.1|3\.0){_LATER}": "lgpl",
    rf"agpl-[13]\.0{_LATER}": "agpl",
    r"mpl-2\.0(-no-copyleft-exception)?": "mpl-2",
    r"epl-[12]\.0": "epl",
    r"ofl-1\.[01](-no-rfn|-rfn)?": "ofl",
    r"cc-by-nc(-sa|-nd)?-[1-4]\.[05](-[a-z]+)?": "cc-by-nc",
    r"cc-by-sa-[1-4]\.[05](-[a-z]+)?": "cc-by-sa",
    r"cc-by-nd-[1-4]\.[05](-[a-z]+)?": "cc-by-nd",
    r"cc-by-[1-4]\.[05](-[a-z]+)?": "cc-by",
    r"cc0-1\.0": "cc0",
    r"unlicense": "public-domain",
}
#: How freely a licence allows reuse, from 0 (not at all) to 1 (without conditions).
FREEDOM = {
    "cc0": 1.0, "public-domain": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "apache-2": 0.9, "cc-by": 0.8,
    "zlib": 0.9, "bsl-1": 0.9, "ofl": 0.7, "epl": 0.6, "mpl-2": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl-2": 0.4, "gpl-3": 0.4, "agpl": 0.3, "cc-by-nd": 0.2,
    "cc-by-nc": 0.1, "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.2

_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}
_IDENTIFIERS = [(re.compile(pattern), label) for pattern, label in IDENTIFIERS.items()]


def identifier_label(name: str) -> str | None:
    """Label of a whole licence identifier in lower case; None if it isn't a known one."""
    return next((label for pattern, label in _IDENTIFIERS if pattern.fullmatch(name)), None)


def parse_expression(text: str) -> tuple[set[str], float] | None:
    """Labels named by a licence expression, and its freedom; None if it isn't one or names no
    known licence, as prose behind a tag does. An unknown name beside known ones has no label.

    Reads the longest valid start of the line by the shunting-yard method. WITH binds tighter
    than AND, and AND tighter than OR. A choice (OR) is as free as its freest side, a sum
    (AND) as its strictest; an exception (WITH) leaves its licence's freedom.
    """
    output: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        joined = waiting.pop()
        (labels, freedom), (more, other) = output[-2:]
        del output[-2:]
        if joined == "with":
            output.append((labels, freedom))
        else:
            output.append((labels | more, max(freedom, other) if joined == "or" else min(freedom, other)))

    operand_next = True
    for token in _TOKEN.findall(text.lower()):
        if operand_next:
            if token == "(":
                waiting.append(token)
                continue
            if token == ")" or token in _BINDS:
                return None
            name = token.rstrip(".-")
            label = identifier_label(name)
            output.append(({label}, FREEDOM[label]) if label else (set(), UNKNOWN_FREEDOM))
            operand_next = False
        elif token in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[token]:
                apply()
            waiting.append(token)
            operand_next = True
        elif token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break  # the expression is over; prose or a comment's end follows
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply()
    return output[0] if output[0][0] else None


def scan_text(text: str | None, index: PhraseIndex) -> tuple:
    """Number of words; places, first and last start of base notices; base labels; all labels;
    freedom: that of the strictest licence named, 0 if there is none."""
    words = split_words(text)
    starts, base, labels, freedom = [], set(), set(), []
    for first, last, (label, is_base) in index.find(words):
        if label is None:
            end = word_spans(text, [(first, last)])[0][1]
            found = parse_expression(text[end:].lstrip(" \t:").split("\n", 1)[0])
            if found:
                labels |= found[0]
                freedom.append(found[1])
            continue
        labels.add(label)
        freedom.append(FREEDOM[label])
        if is_base:
            starts.append(first)
            base.add(label)
    bounds = (min(starts), max(starts)) if starts else (None, None)
    return len(words), len(starts), *bounds, sorted(base), sorted(labels), min(freedom, default=0.0)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licences named in each document (`doc_id`, `text`; other columns are ignored).

    One row per document: `n_words`, `n_base` places of base notices with the first and last
    word they start at (null without any), `base_labels`, `labels`, and `score`, the freedom
    of the strictest licence. A null or empty text names none and scores 0.
    """
    kinds = [pa.int64()] * 5 + [pa.list_(pa.string())] * 2 + [pa.float64()]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = [(k, (v, False)) for k, v in NOTICES.items()] + [(k, (v, True)) for k, v in BASE_NOTICES.items()]
        index = PhraseIndex((tuple(split_words(k)), v) for k, v in [*phrases, (TAG, (None, False))])
        for batch in batches:
            rows = [(i, *scan_text(t.as_py(), index)) for i, t in zip(batch.column(0).to_pylist(), batch.column(1))]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels array<string>, labels array<string>, score double"
    )
    return documents.select("doc_id", "text").mapInArrow(scan, schema)
