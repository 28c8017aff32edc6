"""Test license detection. All notices and copyright holders are synthetic."""

import textwrap

from asknown.llm import jobs
from asknown.llm.license_rules import (
    BSD_THIRD_CLAUSE,
    BSD_TWO_CLAUSES,
    LICENSES,
    MIT_GRANT,
)
from asknown.llm.licenses import scan_licenses
from tests.llm.corpora import make_documents, get_executed_plan, runs_python
from tests.support import assert_same_rows

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
BSD_NUMBERED = BSD_TWO_CLAUSES.replace("met: ", "met: 1. ").replace(
    "disclaimer. ", "disclaimer. 2. "
)
BSD_CUSTOM_THIRD_CLAUSE = BSD_THIRD_CLAUSE.replace(
    "the copyright holder", "Example Works"
)
MIT_FIRST, MIT_SECOND = MIT_GRANT.split(": ")


def _make_header_comment(text):
    return (
        "/*\n * Copyright (c) 2020 Example Works\n"
        + textwrap.indent(textwrap.fill(text, 70), " * ")
        + "\n */"
    )


CASES = {
    "Some prose\nReleased under the MIT License\nmore prose": (["MIT"], "permissive"),
    "THE PHOTO IS AVAILABLE UNDER A CC-BY-SA 3.0 LICENCE!": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not': (
        ["Apache-2.0"],
        "permissive",
    ),
    "# SPDX-License-Identifier: LGPL-2.1-or-later\nimport os": (
        ["LGPL-2.1"],
        "copyleft",
    ),
    "Distributed under the GPLv2. Distributed under the GPLv2.": (
        ["GPL-2.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0. Released under the MIT License.": (
        ["CC-BY-NC-4.0", "MIT"],
        "noncommercial",
    ),
    "© 2020 Example Works, all rights reserved": ([ALL_RIGHTS_RESERVED], "proprietary"),
    _make_header_comment(MIT_GRANT): (["MIT"], "permissive"),
    _make_header_comment(f"All rights reserved. {BSD_NUMBERED}"): (
        ["BSD-2-Clause", ALL_RIGHTS_RESERVED],
        "permissive",
    ),
    _make_header_comment(f"{BSD_NUMBERED} 3. {BSD_CUSTOM_THIRD_CLAUSE}"): (
        ["BSD-3-Clause"],
        "permissive",
    ),
    _make_header_comment(
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ): (["GPL-3.0"], "copyleft"),
    f"{MIT_FIRST}: One. Two. {MIT_SECOND}": (["MIT"], "permissive"),
    f"{MIT_FIRST}: One. Two. Three. {MIT_SECOND}": ([], "none"),
    f"{MIT_SECOND} {MIT_FIRST}:": ([], "none"),
    "This is not licensed under the MIT License.": ([], "none"),
    "We compared the MIT License with CC BY 4.0. Not all rights reserved seats.": (
        [],
        "none",
    ),
    "word " * 200_000
    + "\n" * 50_000
    + "Released under CC0.": (["CC0-1.0"], "public-domain"),
    "": ([], "none"),
    None: ([], "none"),
}


def test_distinguishes_notices_and_license_text_from_mentions(spark):
    docs_df = make_documents(
        spark, list(enumerate(CASES)), licenses=1, license_category=2, sentence="mine"
    )
    scanned_df = scan_licenses(docs_df)
    assert scanned_df.columns == docs_df.columns
    actual = {
        row.doc_id: (row.licenses, row.license_category) for row in scanned_df.collect()
    }
    assert actual == dict(enumerate(CASES.values()))


def test_each_wording_matches_only_its_own_license(spark):
    expected = [
        (wording, (license.identifier,))
        for license in LICENSES
        for wording in license.wordings()
    ] * 2
    scanned_rows = scan_licenses(
        make_documents(spark, [(None, wording) for wording, _ in expected])
    ).collect()
    assert_same_rows(
        [(row.text, tuple(row.licenses)) for row in scanned_rows], expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_job_detects_sample_notices_without_shuffle_or_python_udfs(
    spark, sample_dir, sample_texts
):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        ALL_RIGHTS_RESERVED: "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    result_df = jobs.document_licenses(spark, sample_dir)
    expected = {
        doc_id: [name for name, notice in notices.items() if notice in text]
        for doc_id, text in sample_texts.items()
    }
    assert {row.doc_id: row.licenses for row in result_df.collect()} == expected
    assert "Exchange" not in get_executed_plan(result_df) and not runs_python(result_df)
