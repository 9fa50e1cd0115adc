"""License detection for documents.

One Aho-Corasick automaton finds all notice phrases and ``SPDX-License-Identifier`` tags in a single
pass over a text's words. The expression after each tag is then parsed and evaluated.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so
phrases match across line breaks, hyphens and comment markers.
"""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from coursepulse.llm.license_expressions import (
    LICENSE_CATEGORIES,
    CATEGORY_BY_FAMILY,
    UNKNOWN,
    LicenseExpression,
    parse_expression,
)
from coursepulse.llm.texts import map_bytes, normalize_words, build_translation_table

# Maps each notice phrase to its license family.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = BASE_NOTICES | {
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SPDX_TAG = "spdx license identifier"

# Confidence score for each kind of evidence.
_TAG_SCORE = 1.0
_NOTICE_SCORE = 0.8
_DOUBTFUL_SCORE = 0.5

_WORD_TRANSLATION_TABLE = build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
_TAG_SEPARATOR_PATTERN = re.compile(r"""["']?[ \t]*[:=][ \t]*["']?""")
_SCAN_RESULT_SCHEMA = """struct<
    n_words: long,
    findings: array<struct<word: long, phrase: string, label: string>>,
    expressions: array<string>,
    terms: string,
    score: double>"""


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each document for license notices and SPDX tags.

    Returns ``doc_id``, ``n_words``, ``findings``, ``expressions``, ``terms`` and ``score``. Each
    finding has the zero-based index of its first ``word``, the ``phrase`` and a license family as
    its ``label``. Overlapping phrases are all reported, and a tag yields one finding per family.

    ``terms`` is the most restrictive category among the valid tags or, if there are none, among the
    notices; "all rights reserved" applies only if no license is named. ``score`` is 1 for valid
    tags, 0.8 if the notices agree, and 0.5 if they conflict or there is only a malformed tag.

    There is one output row per input row, including duplicates and null ids; other columns are
    ignored. A text with no findings, such as a null or empty one, has null ``terms`` and score 0.
    Texts are never truncated. Empty input returns no rows.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, SPDX_TAG: None}.items():
        words = normalize_words(phrase.encode(), _WORD_TRANSLATION_TABLE).decode(
            "latin-1"
        )
        automaton.add_word(words, (words.count(" ") - 1, phrase, label))
    automaton.make_automaton()

    scan_result = map_bytes(
        lambda text: _scan_text(text, automaton), _SCAN_RESULT_SCHEMA
    )
    return docs.select("doc_id", scan_result.alias("report")).select(
        "doc_id", "report.*"
    )


def _scan_text(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    # Latin-1 decodes each byte to one character, so byte offsets and string offsets are equal.
    words = normalize_words(text, _WORD_TRANSLATION_TABLE).decode("latin-1")
    notices, tag_positions = [], []
    prev_end = word_count = 0
    for end, (length, phrase, label) in automaton.iter(words):
        word_count += words.count(" ", prev_end, end)
        prev_end = end
        if label is None:
            tag_positions.append(word_count - length)
        else:
            notices.append((word_count - length, phrase, label))

    findings, expressions = set(notices), []
    for word_index, expression in (
        _parse_spdx_tags(text, tag_positions) if tag_positions else ()
    ):
        families = expression.families if expression else [UNKNOWN]
        findings.update((word_index, SPDX_TAG, family) for family in families)
        expressions += [expression] if expression else []
    # Among phrases starting at the same word, keep the last match: it is the longest and most specific.
    notice_families = set(
        {word_index: label for word_index, _, label in notices}.values()
    )
    classification = (
        _classify_license(expressions, notice_families) if findings else (None, 0.0)
    )
    sources = list(dict.fromkeys(expression.source for expression in expressions))
    return words.count(" ") - 1, sorted(findings), sources, *classification


def _parse_spdx_tags(
    text: bytes, tag_positions: list[int]
) -> Iterator[tuple[int, LicenseExpression | None]]:
    """Yield each tag's word index and expression (None if malformed).

    Matches that are not followed by a ``:`` or ``=`` separator are skipped.
    """
    in_word = np.frombuffer(
        text.translate(_WORD_TRANSLATION_TABLE) + b" ", np.uint8
    ) != ord(" ")
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    decoded = text.decode("latin-1")
    for word_index in tag_positions:
        if separator := _TAG_SEPARATOR_PATTERN.match(
            decoded, word_ends[word_index + SPDX_TAG.count(" ")]
        ):
            try:
                yield word_index, parse_expression(decoded, separator.end())
            except ValueError:
                yield word_index, None


def _classify_license(
    expressions: list[LicenseExpression], notice_families: set[str]
) -> tuple[str, float]:
    if expressions:
        return (
            max(
                (expression.terms for expression in expressions),
                key=LICENSE_CATEGORIES.index,
            ),
            _TAG_SCORE,
        )
    categories = {CATEGORY_BY_FAMILY.get(family, UNKNOWN) for family in notice_families}
    effective_categories = categories - {"proprietary"} or categories
    score = _NOTICE_SCORE if len(effective_categories) == 1 else _DOUBTFUL_SCORE
    return (
        max(effective_categories, key=LICENSE_CATEGORIES.index, default=UNKNOWN),
        score,
    )
