"""Tests for license detection. Copyright holders and modified licenses are fictional."""

import textwrap

import pytest

from tests.llm.texts import documents, edge_case_rows, random_text
from tests.support import lookup, physical_plan, collect_tuples
from tillkeeper.llm import licenses, queries
from tillkeeper.llm.corpus import read_corpus_table
from tillkeeper.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    LicenseText,
    default_license_texts,
)

LICENSE_BODIES = {
    entry.license_id: entry.text
    for entry in default_license_texts()
    if entry.text.startswith("\n")
}
RESERVED_LICENSE_ID = ALL_RIGHTS_RESERVED.license_id


def test_each_known_license_matches_only_itself(spark):
    catalog = default_license_texts()
    result_df = licenses.scan(
        documents(spark, [(n, entry.text) for n, entry in enumerate(catalog)])
    )
    assert sorted(collect_tuples(result_df)) == [
        (n, [entry.license_id], entry.terms, True) for n, entry in enumerate(catalog)
    ]


def test_normalization_ignores_cosmetic_but_not_substantive_changes(spark):
    mit = LICENSE_BODIES["MIT"]
    bsd = LICENSE_BODIES["BSD-3-Clause"]
    reformatted = textwrap.fill(
        mit.upper().replace('"', "“").replace("SUBLICENSE", "sub-licence"), 40
    )
    bulleted = bsd.replace("\n1. ", "\n* ").replace(
        "COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"
    )
    cases = [
        (
            f"MIT Licence\r\nCopyright (c) 2020 Ann Ash\r\n{reformatted}",
            ["MIT"],
            "permissive",
            True,
        ),
        (textwrap.indent(f"© Bo Lee, Inc.{mit}", " * "), ["MIT"], "permissive", True),
        (
            f"Copyright 1999 Bo. All rights reserved.{bulleted}",
            ["BSD-3-Clause", RESERVED_LICENSE_ID],
            "permissive",
            True,
        ),
        (
            f"{random_text(1, 50_000)}{mit}\n\n{random_text(2, 50)}",
            ["MIT"],
            "permissive",
            False,
        ),
        (mit.replace("free of charge", "for a fee"), [], "unknown", False),
        ("It is not licensed under the MIT License.", [], "unknown", False),
        ("Licensed under the Apache License, Version 3.0.", [], "unknown", False),
        (
            "Text\nReleased under the MIT license\nLicensed under CC BY-NC 4.0.",
            ["CC-BY-NC-4.0", "MIT"],
            "non_commercial",
            False,
        ),
        (
            "Text\n(c) 2021 Ann Ash. All rights reserved.",
            [RESERVED_LICENSE_ID],
            "reserved",
            False,
        ),
    ]
    result_df = licenses.scan(
        documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    assert sorted(collect_tuples(result_df)) == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def test_handles_edge_case_rows_with_custom_catalog(spark):
    catalog = [
        LicenseText("Own", "copyleft", "The same row, twice!"),
        LicenseText("No", "copyleft", ""),
    ]
    result_df = licenses.scan(documents(spark, edge_case_rows()), catalog)
    assert lookup(result_df, "doc_id", "licenses") == {
        doc_id: ["Own"] * (doc_id == 2**63 - 1) for doc_id, _ in edge_case_rows()
    }
    assert licenses.scan(documents(spark, []), catalog).isEmpty()
    with pytest.raises(ValueError, match="known texts"):
        licenses.scan(documents(spark, []), [])


def test_query_detects_license_notices_in_sample_corpus(spark, small_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": RESERVED_LICENSE_ID,
        "Released under the MIT License.": "MIT",
    }
    texts = lookup(read_corpus_table(spark, small_dir, "documents"), "doc_id", "text")
    result_df = queries.scan_licenses(spark, small_dir)
    assert "BroadcastHashJoin" in physical_plan(result_df)
    assert lookup(result_df, "doc_id", "licenses") == {
        doc_id: [
            license_id
            for notice, license_id in notices.items()
            if notice in text.split("\n")
        ]
        for doc_id, text in texts.items()
    }
