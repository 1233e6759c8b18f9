import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.llm import expected, queries
from tallyhouse.llm.license_rules import SIGNATURES, Signature
from tallyhouse.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.support import TEXT_SCHEMA, make_text, with_conflicting_columns
from tests.support.compare import assert_matches_sql
from tests.support.frames import collect_sorted

LICENSE_CASES = {
    "Released under the MIT License.": ["mit"],
    "# SPDX-License-Identifier: MIT-0": ["mit-0"],
    'Licensed under the Apache License, Version 2.0 (the "License")': ["apache-2"],
    "See https://www.apache.org/licenses/LICENSE-2.0": ["apache-2"],
    "licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "the GNU Lesser General Public License as published by the Free Software Foundation; either\nversion 2.1": [
        "lgpl-2.1"
    ],
    "GNU Affero General Public License v3.0": ["agpl-3"],
    "GPLv2 or LGPLv3": ["gpl-2", "lgpl-3"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "Neither the name of Example Ltd. nor the names of its contributors may be used to endorse": [
        "bsd-3-clause"
    ],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "This code is not licensed under the GNU General Public License.": [],
    "Er kam mit Lizenz und Gepäck; submit license forms to the Apache tribe.": [],
}


@pytest.mark.parametrize("text", LICENSE_CASES)
def test_scanner_keeps_only_most_specific_label(text):
    _, detections = LicenseScanner(SIGNATURES).scan(text.encode())
    assert (
        sorted(
            label for label, *_, suppressed in detections if label and not suppressed
        )
        == LICENSE_CASES[text]
    )


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    assert len({signature.pattern for signature in SIGNATURES}) == len(SIGNATURES) > 250
    for signature in SIGNATURES:
        match = data.draw(
            st.from_regex(re.compile(signature.pattern.encode()), fullmatch=True)
        )
        assert signature.keyword.encode() in b" " + match + b" "


def test_overlapping_matches_are_resolved_by_containment_then_priority():
    patterns = {
        "inner": "b",
        "first": "a b c",
        "same": "a b c",
        "overlap": "c d",
        "free": "d e",
        "word": "z",
    }
    scanner = LicenseScanner(
        [Signature(label, pattern, "name", 1.0) for label, pattern in patterns.items()]
    )
    _, detections = scanner.scan(b"A, b c-d e zz z z")
    assert [
        (label, start, end)
        for label, _, _, start, end, suppressed in detections
        if not suppressed
    ] == [
        ("first", 0, 3),
        ("free", 3, 5),
        ("word", 6, 7),
        ("word", 7, 8),
    ]
    assert {label for label, *_, suppressed in detections if suppressed} == {
        "inner",
        "same",
        "overlap",
    }


def test_scanner_rejects_signature_without_keyword():
    with pytest.raises(ValueError, match="no keyword"):
        LicenseScanner([Signature("any", "mit|bsd", "name", 1.0)])


def test_query_matches_reference_sql(spark, tiny_dir):
    result_df = queries.license_findings(spark, tiny_dir).drop("labels", "score")
    assert_matches_sql(result_df, expected.CORE_LICENSE_PHRASES_SQL, tiny_dir)


def test_core_phrases_are_always_reported(spark, frame, tmp_path):
    texts = [
        "CC BY-NC-SA, cc_by_nc",
        "not released under the MIT license",
        "éunder the MIT license",
        "cc by ncx",
        None,
    ]
    frame(TEXT_SCHEMA, enumerate([*texts, *LICENSE_CASES])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.license_findings(spark, str(tmp_path))
    assert_matches_sql(
        result_df.drop("labels", "score"),
        expected.CORE_LICENSE_PHRASES_SQL,
        str(tmp_path),
    )
    assert [row[-2] for row in collect_sorted(result_df)[:5]] == [
        "cc-by-nc,cc-by-nc-sa",
        "mit",
        "mit",
        "",
        "",
    ]


def test_handles_edge_case_rows(frame):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "ISC license"),
        (4, "ISC license"),
        (None, make_text(0, 300_000) + " CC0"),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(frame(TEXT_SCHEMA, rows), "labels", "score")
    ).drop("detections")
    no_match = (0, [], 0.0)
    isc_row = (4, 2, ["isc"], 0.75)
    assert collect_sorted(result_df) == [
        (None, 300_001, ["cc0"], 0.75),
        (1, *no_match),
        (2, *no_match),
        (3, *no_match),
        isc_row,
        isc_row,
    ]
    assert scan_licenses(frame(TEXT_SCHEMA, [])).collect() == []
