"""Detect license notice phrases and SPDX identifier tags in a single Aho-Corasick pass."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import partial

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    flatten,
    lit,
    sort_array,
)

from intentcast.llm import license_expressions as expressions
from intentcast.llm.frames import with_struct_fields
from intentcast.llm.tasks import make_text_udf
from intentcast.llm.words import LETTERS

# License notice phrases mapped to their license labels.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = {
    **BASE_NOTICES,
    "alle rechte vorbehalten": "reserved",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc0 1.0": "cc0-1.0",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "general public licence": "gpl",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "gnu free documentation license": "gfdl",
    "eclipse public license": "epl",
    "mozilla public license": "mpl",
    "apache license": "apache",
    "apache license 2.0": "apache-2.0",
    "apache license version 2.0": "apache-2.0",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mit licence": "mit",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
}

_SPDX_TAG = "spdx license identifier"
_NON_LETTERS_TO_SPACES = bytes(
    byte if LETTERS[byte] else ord(" ") for byte in range(256)
)
_WORD_PATTERN = re.compile(rb"[^ ]+")
_TAG_SEPARATOR_PATTERN = re.compile(r"[\"']?[ \t]*[:=]?[ \t]*[\"']?")
_FINDINGS_SCHEMA = (
    "n_words long, findings array<struct<"
    "start: long, phrase: string, licenses: array<string>, restriction: double>>"
)


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICES, text_col: str = "text"
) -> DataFrame:
    """Annotate each document with the licenses declared in its text.

    Phrases match consecutive words, ignoring punctuation and ASCII case. The expression after an
    `SPDX-License-Identifier:` tag is parsed and evaluated; a malformed expression is reported as
    the license "unknown". Adds these columns:

    - `n_words`: the word count, where a word is a run of ASCII alphanumeric or non-ASCII characters;
    - `findings`: the matches in text order, each with `start` (0-based word index), `phrase`,
      `licenses` and `restriction`. Overlaps resolve to the leftmost-longest match, so Lesser GPL is
      not reported as GPL; the other matches are listed without licenses or restriction;
    - `licenses`: the distinct licenses found, sorted;
    - `restriction`: the maximum score, from 0 (unrestricted or no findings) to 1 (reserved).

    Each text is scanned independently and in full, so duplicate rows get identical results and
    empty input gives empty output. Null text is treated as empty. Existing columns are preserved
    unless they share a name with an output column, in which case they are overwritten.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, _SPDX_TAG: None}.items():
        words = phrase.encode().lower().translate(_NON_LETTERS_TO_SPACES).split()
        if not words:
            raise ValueError(f"the phrase {phrase!r} has no words")
        automaton.add_word(_join_with_spaces(words), (len(words), phrase, label))
    automaton.make_automaton()

    scanned = with_struct_fields(
        docs, make_text_udf(partial(_scan_texts, automaton), _FINDINGS_SCHEMA)(text_col)
    )
    max_restriction = coalesce(array_max("findings.restriction"), lit(0.0))
    licenses = sorted_distinct(flatten("findings.licenses"))
    return scanned.withColumns({"licenses": licenses, "restriction": max_restriction})


def sorted_distinct(values: Column) -> Column:
    """Deduplicate and sort an array column."""
    return sort_array(array_distinct(values))


def _join_with_spaces(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, decoding one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _scan_texts(
    automaton: ahocorasick.Automaton, texts: list[bytes]
) -> Iterator[tuple]:
    for text in map(bytes.lower, texts):
        words = text.translate(_NON_LETTERS_TO_SPACES).split()
        normalized = _join_with_spaces(words)
        matches, position, end = [], 0, 0
        for end_offset, (n_words, phrase, label) in automaton.iter(normalized):
            end += normalized.count(" ", position, end_offset)
            position = end_offset
            matches.append((end - n_words, end, phrase, label))
        matches.sort(key=lambda match: (match[0], -match[1]))
        yield len(words), list(_iter_findings(text, matches))


def _iter_findings(text: bytes, matches: list[tuple]) -> Iterator[tuple]:
    tags = _parse_spdx_tags(
        text, [end for _, end, _, label in matches if label is None]
    )
    covered_end = 0
    for start, end, phrase, label in matches:
        if start < covered_end:
            yield start, phrase, [], None
            continue
        if label is None:
            level, license_ids, covered_end = tags[end]
        else:
            level = expressions.restriction(label)
            license_ids = [label]
            covered_end = end
        yield start, phrase, license_ids, level


def _parse_spdx_tags(
    text: bytes, tag_ends: list[int]
) -> dict[int, tuple[float, list[str], int]]:
    """Map each tag's end word index to (restriction, licenses, expression end word index)."""
    if not tag_ends:
        return {}
    word_ends = [
        word.end()
        for word in _WORD_PATTERN.finditer(text.translate(_NON_LETTERS_TO_SPACES))
    ]
    decoded, tags = text.decode("latin-1"), {}
    for end in tag_ends:
        expression_start = _TAG_SEPARATOR_PATTERN.match(
            decoded, word_ends[end - 1]
        ).end()
        try:
            postfix = expressions.parse(decoded, expression_start)
        except ValueError:
            tags[end] = expressions.UNKNOWN, ["unknown"], end
        else:
            n_words = len(
                " ".join(postfix).encode().translate(_NON_LETTERS_TO_SPACES).split()
            )
            tags[end] = *expressions.evaluate(postfix), end + n_words
    return tags
