"""Tests for detecting license notices in prose and comments and reporting wording differences."""

import textwrap

import pytest

from salesmart.llm.license_texts import TEMPLATES
from salesmart.llm.licenses import LicenseScanner, scan_licenses
from salesmart.llm.queries import license_findings
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words, sample_rows
from tests.support import assert_same_rows, rows_of, sample_data_dir

SCANNER = LicenseScanner()
PROSE = " ".join(random_words(400, seed=1))
MIT = TEMPLATES["MIT"][0]


@pytest.mark.parametrize("name", TEMPLATES)
def test_identifies_every_template_variant_inside_a_comment(name):
    for variant in TEMPLATES[name]:
        lines = textwrap.wrap(variant.upper(), 60, break_on_hyphens=False)
        comment = "\n * ".join(lines).strip(" ./")
        text = f"é🙂 {PROSE}\n/* {comment} */\n{PROSE}"
        (notice,) = SCANNER.scan(text)
        assert (notice.license, notice.similarity, notice.differences) == (name, 1, [])
        assert text[notice.start : notice.end] == comment and notice.saved_bytes > 0


def test_reports_differences_for_reworded_license():
    reworded = MIT.replace("sublicense, and/or sell", "and").replace(
        "so,", "so, for good only,"
    )
    (notice,) = SCANNER.scan(reworded)
    assert notice.differences == ["-sublicense", "-or sell", "+for good only"]


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under the GNU General Public License, version 4.",
        "Released under the ACME License.",
        "No rights reserved.",
        "You need permission and a driving licence; all seats are reserved.",
        MIT[:300],
    ],
)
def test_no_false_positives_on_similar_wording(text):
    assert SCANNER.scan(text) == []


def test_detects_all_consecutive_notices():
    names = [
        "MIT",
        "BSD-3-Clause",
        "GPL-2.0",
        "MIT",
        "BSD-2-Clause",
        "LGPL-3.0",
        "ISC",
        "0BSD",
    ]
    for variant_index in (0, -1):
        text = "\n\n".join(TEMPLATES[name][variant_index] for name in names * 2)
        assert [notice.license for notice in SCANNER.scan(text)] == names * 2


# The attribution line and filler text are synthetic test data.
UNLISTED_LICENSE_TEXT = (
    "Photo licensed under a Creative Commons Attribution 2.0 License."
)
NONSENSE = "die den in. Achsch der chungen der ungte, einverbeheit die, einberung"


@pytest.mark.parametrize(
    ("text", "name"),
    [
        (f"{UNLISTED_LICENSE_TEXT} Code released under the MIT License.", "MIT"),
        (
            f"{UNLISTED_LICENSE_TEXT} All rights reserved.",
            "LicenseRef-All-Rights-Reserved",
        ),
        (f"{NONSENSE}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ],
)
def test_detects_notice_even_when_other_templates_compress_better(text, name):
    assert [(notice.license, notice.similarity) for notice in SCANNER.scan(text)] == [
        (name, 1)
    ]


def test_rejects_template_without_trigger_keyword():
    with pytest.raises(ValueError, match="Own"):
        LicenseScanner({"Own": ["Do as you like."]})


def test_edge_case_rows_are_scanned_without_truncation(spark):
    long_text = PROSE * 300 + " Released under the MIT Licence. All rights reserved."
    scanned_df = scan_licenses(
        documents(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
        )
    )
    expected_licenses = ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert_same_rows(
        rows_of(scanned_df.select("licenses")),
        zip([[]] * len(EDGE_CASE_TEXTS) + [expected_licenses] * 2),
    )
    assert rows_of(scan_licenses(documents(spark, []))) == []


def test_detects_license_notices_in_sample_documents(spark):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public",
        "LicenseRef-All-Rights-Reserved": "rights reserved",
        "MIT": "MIT License",
    }
    expected = {
        row["doc_id"]: ",".join(
            name for name, phrase in phrases.items() if phrase in row["text"]
        )
        for row in sample_rows("documents", "sf0.1")
    }
    findings_df = license_findings(spark, sample_data_dir("sf0.1"))
    assert dict(rows_of(findings_df.select("doc_id", "licenses"))) == expected
