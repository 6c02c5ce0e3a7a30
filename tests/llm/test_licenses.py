"""Tests for licence detection. The notices are synthetic, based on the public licence texts."""

from keyloom.llm.license_rules import LicenseRule
from keyloom.llm.licenses import scan_licenses
from tests.llm.support import (
    make_documents_df,
    make_filler_text,
    sort_rows,
    collect_sorted_rows,
)
from tests.support import get_physical_plan

BSD_2 = """/* Copyright (c) 2020 Example, Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example nor the names of its contributors may be used
 *    to endorse or promote products derived from this software without permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.\n\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
GNU_NOTICE_TEMPLATE = """# This program is free software: you can redistribute it and/or modify it under the terms of the
# GNU {} Public License as published by the Free Software Foundation, either version {} of the
# License, or (at your option) any later version."""
CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("LICENCED  UNDER THE APACHE LICENCE, VERSION 2.0.", ["Apache-2.0"], "permissive"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Distributed under GPLv2+", ["GPL-2.0-or-later"], "copyleft"),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (GNU_NOTICE_TEMPLATE.format("General", "3"), ["GPL-3.0-or-later"], "copyleft"),
    (
        GNU_NOTICE_TEMPLATE.format("Lesser General", "2.1"),
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (
        "This form is subject to the terms of the Mozilla Public License, v. 2.0. See there.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 licence",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (BSD_2, ["BSD-2-Clause"], "permissive"),
    (BSD_2 + BSD_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (MIT_GRANT + MIT_NOTICE, ["MIT"], "permissive"),
    (f"{MIT_NOTICE} {MIT_GRANT}", ["LicenseRef-Unknown"], "unknown"),
    ("Licensed under the Example Community Terms.", ["LicenseRef-Unknown"], "unknown"),
    ("© 2021 Example. All rights reserved.", ["LicenseRef-Proprietary"], "proprietary"),
    (
        "Copyright 2021 Example\nAll rights reserved\nLicense: MIT",
        ["MIT"],
        "permissive",
    ),
    (
        "Code license: MIT. Photos: all rights reserved.",
        ["MIT", "LicenseRef-Proprietary"],
        "proprietary",
    ),
    (
        "This text is dedicated to the public domain.",
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    ("It is not licensed under the MIT License.", [], "none"),
    (
        "She studied at MIT, read about the GPL 3 and lost her driving license under the sofa.",
        [],
        "none",
    ),
]


def test_classifies_license_notices_by_sentence_patterns(spark):
    docs_df = make_documents_df(
        spark,
        {
            n: f"{make_filler_text(n, 9)}.\n{case[0]}\n\n{make_filler_text(n, 9)}."
            for n, case in enumerate(CASES)
        },
    )
    actual = collect_sorted_rows(
        scan_licenses(docs_df), "doc_id", "licenses", "license_category"
    )
    assert actual == sort_rows((n, *case[1:]) for n, case in enumerate(CASES))


def test_reports_sentence_ids(spark):
    (row,) = scan_licenses(
        make_documents_df(
            spark, {1: f"Intro. {BSD_2} Other words. More. License: ISC. End."}
        )
    ).collect()
    expected = "Copyright AllRightsReserved BsdGrant BsdSource BsdBinary Text ISC"
    assert (row.license_sentences, row.licenses) == (
        expected.split(),
        ["BSD-2-Clause", "ISC"],
    )


def test_accepts_custom_sentence_patterns_and_rules(spark):
    sentence_patterns = {"Use": "use it", "Tea": "buy me (?:a )?tea"}
    rules = [LicenseRule("Teaware", "permissive", "Use Tea")]
    docs_df = make_documents_df(
        spark, {1: "Use it! Buy me a tea.", 2: "Buy me tea. Use it."}
    )
    scanned_df = scan_licenses(docs_df, sentence_patterns, rules, cues=["use", "tea"])
    assert collect_sorted_rows(scanned_df, "doc_id", "licenses") == [
        (1, ["Teaware"]),
        (2, []),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(strained):
    mit_text = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, "Some words. " * 100_000 + mit_text),
        (None, mit_text),
        (None, mit_text),
        (4, f"{mit_text} " * 500),
    ]
    scanned_df = scan_licenses(
        make_documents_df(strained, rows, extra="licenses license_sentences other")
    )
    expected = [
        (doc_id, ["MIT"] if text else [], "permissive" if text else "none", "mine")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        scanned_df, "doc_id", "licenses", "license_category", "other"
    ) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(scanned_df)


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
