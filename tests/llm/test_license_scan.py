"""Compare the license index with a brute-force scan. Text surrounding the notices is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siterank.llm.license_scan import LicenseIndex, scan_licenses
from siterank.llm.license_templates import COMMON_NAMES, TEMPLATES, Template
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict

INDEX = LicenseIndex(TEMPLATES, 0.7)
LICENSE_FRAGMENTS = [
    "MIT ",
    "mit-",
    "License.",
    "license",
    " ",
    "apache_",
    "General Public ",
    "é",
    "public\n",
]
MIT_GRANT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software '
    "without restriction"
)


def matches(*texts):
    return INDEX.scan(pa.array(texts, pa.string()))[1].to_pylist()


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(LICENSE_FRAGMENTS)).map("".join), min_size=1))
def test_finds_all_name_occurrences_within_document_boundaries(texts):
    for text, doc_matches in zip(texts, matches(*texts)):
        for template in COMMON_NAMES:
            words, phrase = split(text), split(template.text)
            positions = [
                start
                for start in range(len(words))
                if words[start : start + len(phrase)] == phrase
            ]
            assert [
                m["first_word"] for m in doc_matches if m["template"] == template.name
            ] == positions


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.name)
def test_each_template_matches_only_its_own_license(template):
    (doc_matches,) = matches(f"kari {template.text} motu")
    outermost = [
        (m["label"], m["first_word"], m["score"])
        for m in doc_matches
        if not m["nested"]
    ]
    assert outermost == [(template.label, 1, 1.0)]


def test_fuzzy_match_tolerates_edits_but_requires_mandatory_phrases():
    edited_notice = MIT_GRANT_TEXT.replace("any person", "any kind and gentle firm")
    (match,), missing_phrase_matches, reordered_matches = matches(
        edited_notice,
        MIT_GRANT_TEXT.replace("without", "with"),
        " ".join(sorted(MIT_GRANT_TEXT.split())),
    )
    assert match["label"] == "mit" and 0.9 < match["score"] < 1
    assert (match["first_word"], match["last_word"]) == (
        0,
        len(split(edited_notice)) - 1,
    )
    assert missing_phrase_matches == reordered_matches == []


def test_scan_licenses_handles_edge_cases(spark):
    long_text = f"{generate_text(random.Random(1), 100_000)} CC BY-NC 4.0, GNU Lesser General Public License"
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, long_text, "MIT license " * 5_000, "MIT license " * 5_000],
    )
    scanned_df = scan_licenses(
        with_conflicting_columns(docs, ["matches", "licenses", "n_words"])
    )
    actual = collect_as_dict(
        scanned_df.selectExpr("*", "size(matches) AS n"), "doc_id", "licenses", "n"
    )
    assert actual == dict.fromkeys(range(8), ([], 0)) | {
        8: (["cc-by-nc", "lgpl"], 3),
        9: (["mit"], 5_000),
        10: (["mit"], 5_000),
    }
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_without_words():
    with pytest.raises(ValueError, match="without a word"):
        LicenseIndex([Template("blank", "none", "?!")], 0.7)
