from reelake.llm.licenses import MARKERS, RULES, SENTENCES, find_licenses
from tests.llm.builders import documents, no_documents, odd_documents
import re

MIT = """Some tool.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""


def licenses(spark, *texts):
    rows = find_licenses(documents(spark, list(texts))).orderBy("doc_id").collect()
    return [r.licenses for r in rows]


def test_named_and_full_licences(spark):
    assert licenses(
        spark,
        "Hello there.\nLicensed under CC BY-NC 4.0.",
        "table | row\nReleased under the MIT License.\nAll rights reserved.",
        MIT,
        "We discuss whether the MIT License is permissive.",
        MIT.replace("The above", "A new sentence. The above"),
    ) == [["CC-BY-NC-4.0"], ["MIT", "All-Rights-Reserved"], ["MIT"], [], ["MIT"]]


def test_every_sentence_is_found_as_it_is_written(spark):
    entries = [(name, sentence) for name, variants in SENTENCES.items() for sentence in variants]
    rows = find_licenses(documents(spark, [f"See the license.\n\n{s}\n\nMore text." for _, s in entries])).orderBy("doc_id").collect()
    assert [(e, r.license_sentences) for e, r in zip(entries, rows)] == [(e, [e[0]]) for e in entries]


def test_tags_and_notices_of_source_files(spark):
    notice = """/* A tool.
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */"""
    older = notice.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2")
    assert licenses(
        spark,
        notice,
        older,
        "// Copyright A. Person\n// SPDX-License-Identifier: MIT\nint x;",
        "# SPDX-License-Identifier: (MIT OR Apache-2.0) AND MPL-2.0\nx = 1",
        "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */\nint x;",
    ) == [["GPL-3.0"], ["GPL-2.0"], ["MIT"], ["Apache-2.0", "MIT", "MPL-2.0"], ["GPL-2.0"]]


def test_sentences_must_come_in_order(spark):
    grant, notice = MIT.split("\n\n")[1:]
    assert licenses(spark, f"{notice}\n\n{grant}") == [[]]


def test_each_rule_has_a_marker(spark):
    for _, rule in RULES:
        for variants in SENTENCES[rule[0]]:
            assert any(re.search(MARKERS, v) for name in rule for v in [variants, *SENTENCES[name]])


def test_odd_rows_stay(spark):
    rows = find_licenses(odd_documents(spark)).collect()
    assert len(rows) == 15 and all(r.licenses == [] for r in rows)
    assert find_licenses(no_documents(spark)).count() == 0
