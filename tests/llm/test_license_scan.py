import random
import re

import pytest

from coursepulse.llm import queries
from coursepulse.llm.license_expressions import parse_expression
from coursepulse.llm.license_scan import BASE_NOTICES, scan_licenses
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents_df,
    sort_rows,
    write_corpus,
)

FRAGMENTS = (
    "GNU general Public",
    "License",
    "licenses",
    "Apache",
    "CC",
    "by",
    "MIT",
    "é",
    "2",
)
SEPARATORS = (" ", " ", "\n * ", "-", "_", "", " ")


def brute_force(row):
    lowered = (row["text"] or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = sorted(
        (i, label)
        for phrase, label in BASE_NOTICES.items()
        for i, word in enumerate(words)
        if phrase.startswith(word)
        and words[i : i + len(phrase.split())] == phrase.split()
    )
    first_pos, last_pos = (matches[0][0], matches[-1][0]) if matches else (None, None)
    labels = ",".join(sorted({label for _, label in matches}))
    return row["doc_id"], len(words), len(matches), first_pos, last_pos, labels


def test_phrase_positions_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choice(FRAGMENTS) + rng.choice(SEPARATORS) for _ in range(40))
        for _ in range(300)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *map(document, range(302), [*texts, "cc by", "cc by " * 30_000]),
    ]
    actual = collect_sorted_rows(
        queries.scan_licenses(spark, write_corpus(tmp_path, rows))
    )
    assert [row[:6] for row in actual] == sort_rows(map(brute_force, rows))
    assert all(set(row[5].split(",")) <= {"", *row[6].split(",")} for row in actual)
    assert sum(row[2] > 0 for row in actual) > 100


@pytest.mark.parametrize(
    ("text", "families", "terms"),
    [
        ("MIT", ["mit"], "permissive"),
        ("GPL-2.0+ or MIT */", ["gpl", "mit"], "permissive"),
        ("MIT AND GPL-3.0-only\nOR MIT", ["mit", "gpl"], "copyleft"),
        ("MIT OR Apache-2.0 AND GPL-2.0", ["mit", "apache", "gpl"], "permissive"),
        ("(MIT OR Apache-2.0) AND GPL-2.0", ["mit", "apache", "gpl"], "copyleft"),
        (
            "MIT AND GPL-2.0 WITH Classpath-exception-2.0",
            ["mit", "gpl"],
            "weak-copyleft",
        ),
        ("GPL-2.0 WITH Other-exception", ["gpl"], "copyleft"),
        ("CC-BY-NC-SA-4.0 applies to the images.", ["cc-by-nc"], "restricted"),
        ("LicenseRef-Own AND CC0-1.0)", ["unknown", "cc0"], "unknown"),
        pytest.param(
            "(" * 5000 + "0BSD" + ")" * 5000, ["0bsd"], "public-domain", id="deep"
        ),
    ],
)
def test_parses_spdx_expressions(text, families, terms):
    assert parse_expression(text)[1:] == (families, terms)


@pytest.mark.parametrize(
    "text", ["", "MIT OR", "(MIT", "AND MIT", "()", "(MIT OR ISC) WITH LLVM"]
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        parse_expression(text)


def test_spdx_tags_take_precedence_over_notices(spark):
    cases = [
        ("é // SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT", "permissive", 1.0),
        (
            "SPDX-License-Identifier: MIT\n# spdx-license-identifier: MPL-2.0",
            "weak-copyleft",
            1.0,
        ),
        ("SPDX-License-Identifier: (MIT", "unknown", 0.5),
        ("Always add an SPDX license identifier", None, 0.0),
        ("All rights reserved. Released under the MIT License.", "permissive", 0.8),
        ("All rights reserved.", "proprietary", 0.8),
        ("Licensed under CC BY-NC 4.0.", "restricted", 0.8),
        ("MIT License, in parts GNU General Public License", "copyleft", 0.5),
    ]
    docs_df = make_documents_df(
        spark, (document(i, case[0]) for i, case in enumerate(cases))
    )
    actual = collect_sorted_rows(
        scan_licenses(docs_df).select("doc_id", "terms", "score", "expressions")
    )
    assert [row[1:3] for row in actual] == [case[1:] for case in cases]
    assert actual[0][3] == ["CC-BY-NC-4.0 OR MIT"]
