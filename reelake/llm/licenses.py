"""Licence recognition by sentences: known sentences get numbers, rules are sequences of them.

Texts are cut into sentences, each is normalised to lower-case words, and known licence
sentences are replaced by their identifiers. A licence is found where its rule's identifiers
follow each other in order; sentences that no rule knows may stand between them.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelake.llm.common import read_table

# Names that a licence goes by after "licensed under", and its identifiers in SPDX tags.
NAMES: dict[str, tuple[str, tuple[str, ...], tuple[str, ...]]] = {
    "Apache-2.0": (
        "apache2_named",
        ("the Apache License, Version 2.0", 'the Apache License, Version 2.0 (the "License")', "the Apache License 2.0", "the Apache-2.0 License"),
        ("Apache-2.0",),
    ),
    "MIT": ("mit_named", ("the MIT License", "MIT"), ("MIT",)),
    "GPL-3.0": (
        "gpl3_named",
        ("the GNU General Public License version 3", "the GNU General Public License v3.0", "the GNU GPL v3", "the GPLv3"),
        ("GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"),
    ),
    "GPL-2.0": (
        "gpl2_named",
        ("the GNU General Public License version 2", "the GNU General Public License v2.0", "the GNU GPL v2", "the GPLv2"),
        ("GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"),
    ),
    "LGPL-3.0": (
        "lgpl3_named",
        ("the GNU Lesser General Public License version 3", "the GNU Lesser General Public License v3.0", "the GNU LGPL v3", "the LGPLv3"),
        ("LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"),
    ),
    "LGPL-2.1": (
        "lgpl21_named",
        ("the GNU Lesser General Public License version 2.1", "the GNU Lesser General Public License v2.1", "the GNU LGPL v2.1", "the LGPLv2.1"),
        ("LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"),
    ),
    "AGPL-3.0": (
        "agpl3_named",
        ("the GNU Affero General Public License version 3", "the GNU Affero General Public License v3.0", "the GNU AGPL v3", "the AGPLv3"),
        ("AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"),
    ),
    "MPL-2.0": (
        "mpl2_named",
        ("the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0", "the Mozilla Public License, Version 2.0"),
        ("MPL-2.0",),
    ),
    "EPL-2.0": ("epl2_named", ("the Eclipse Public License 2.0", "the Eclipse Public License v2.0"), ("EPL-2.0",)),
    "BSL-1.0": ("boost_named", ("the Boost Software License, Version 1.0",), ("BSL-1.0",)),
    "ISC": ("isc_named", ("the ISC License",), ("ISC",)),
    "Unlicense": ("unlicense_named", ("the Unlicense",), ("Unlicense",)),
    "BSD-3-Clause": ("bsd3_named", ("the BSD 3-Clause License", "the 3-Clause BSD License"), ("BSD-3-Clause",)),
    "BSD-2-Clause": ("bsd2_named", ("the BSD 2-Clause License", "the 2-Clause BSD License"), ("BSD-2-Clause",)),
    "CC-BY-NC-4.0": (
        "cc_by_nc_named",
        ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
        ("CC-BY-NC-4.0",),
    ),
    "CC-BY-SA-4.0": (
        "cc_by_sa_named",
        ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
        ("CC-BY-SA-4.0",),
    ),
    "CC-BY-4.0": ("cc_by_named", ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"), ("CC-BY-4.0",)),
    "CC0-1.0": ("cc0_named", ("CC0 1.0", "CC0 1.0 Universal"), ("CC0-1.0",)),
}
OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "This software is licensed under",
)


def _named(names: tuple[str, ...], tags: tuple[str, ...]) -> tuple[str, ...]:
    return (*[f"{o} {n}" for o in OPENINGS for n in names], *[f"SPDX-License-Identifier: {t}" for t in tags])


def _gnu_notice(name: str, version: str) -> tuple[str, ...]:
    """The first sentence of a GNU licence's notice, for programs and libraries."""
    return tuple(
        f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation{end}"
        for work, mark in (("program", ":"), ("library", ";"))
        for end in (
            f", either version {version} of the License, or (at your option) any later version.",
            f", version {version} of the License.",
            f", version {version}.",
        )
    )


# Licence sentences as they are written. Case and punctuation do not matter.
SENTENCES: dict[str, tuple[str, ...]] = {
    **{sentence: _named(names, tags) for sentence, names, tags in NAMES.values()},
    "apache2_compliance": (
        "you may not use this file except in compliance with the License.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "apache2_as_is": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "mit_grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "mit_notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "gpl_free_software": _gnu_notice("General Public License", "3"),
    "gpl2_free_software": _gnu_notice("General Public License", "2"),
    "lgpl3_free_software": _gnu_notice("Lesser General Public License", "3"),
    "lgpl21_free_software": _gnu_notice("Lesser General Public License", "2.1"),
    "agpl3_free_software": _gnu_notice("Affero General Public License", "3"),
    "gpl_no_warranty": tuple(
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
        for work in ("program", "library")
    ),
    "mpl2_notice": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "isc_grant": tuple(
        f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
        for both in ("and/or", "and")
    ),
    "unlicense_notice": ("This is free and unencumbered software released into the public domain.",),
    "bsd_grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    "bsd_no_endorsement": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    "all_rights_reserved": ("All rights reserved.",),
}

# Licence and the sentences that state it, in order. Each rule is tried on its own.
_STATED_BY: tuple[tuple[str, tuple[str, ...]], ...] = (
    *[(name, (sentence,)) for name, (sentence, _, _) in NAMES.items()],
    ("Apache-2.0", ("apache2_compliance", "apache2_as_is")),
    ("MIT", ("mit_grant", "mit_notice")),
    ("GPL-3.0", ("gpl_free_software", "gpl_no_warranty")),
    ("GPL-2.0", ("gpl2_free_software", "gpl_no_warranty")),
    ("LGPL-3.0", ("lgpl3_free_software", "gpl_no_warranty")),
    ("LGPL-2.1", ("lgpl21_free_software", "gpl_no_warranty")),
    ("AGPL-3.0", ("agpl3_free_software", "gpl_no_warranty")),
    ("MPL-2.0", ("mpl2_notice",)),
    ("ISC", ("isc_grant",)),
    ("Unlicense", ("unlicense_notice",)),
    ("BSD-3-Clause", ("bsd_grant", "bsd_no_endorsement")),
    ("BSD-2-Clause", ("bsd_grant",)),
    ("All-Rights-Reserved", ("all_rights_reserved",)),
)
# The rules of a licence stand together, in the order of NAMES; licences are reported in it.
RULES = tuple(sorted(_STATED_BY, key=lambda rule: [*NAMES, "All-Rights-Reserved"].index(rule[0])))

# Every rule has a sentence with one of these words; texts without any need no closer look.
MARKERS = r"(?i)licen[cs]e|rights\s+reserved|permission|redistribut|public\s+domain|(released|distributed)\s+under"

# A piece ends at . ! ? ; or : before white space, and at a blank line. A sentence is one piece
# or up to three that adjoin, since licences hold such marks within their sentences.
SENTENCE_END = r"[.!?;:]+[\s\"')*]+|\n[\s*#/]*\n"

# An SPDX tag is a sentence of its own line; each licence of its expression gets its own tag.
SPDX_LINE = r"(?i)(SPDX-License-Identifier:[^\n]*)"
SPDX_OPERATOR = r"[ \t)]+(?:OR|AND|WITH)[ \t(]+(?<=SPDX-License-Identifier:[^\n]{1,300})"


def _sentence_ids(text: Column, end: str) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    plain = lambda s: re.sub(r"[\W_]+", " ", s.lower()).strip()
    known = {plain(sentence): name for name, variants in SENTENCES.items() for sentence in variants}
    ids = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    normal = lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " "))

    def sentences(pieces: Column) -> Column:
        following = lambda i, n: [F.get(pieces, i + k) for k in range(1, n)]
        named = lambda s, i, n: F.try_element_at(ids, F.concat_ws(" ", s, *following(i, n)))
        return F.transform(pieces, lambda s, i: F.coalesce(*[named(s, i, n) for n in (1, 2, 3)]))

    # The outer array has one element, so that the pieces are made once.
    found = F.transform(F.array(F.transform(F.split(text, end), normal)), sentences)[0]
    return F.filter(found, lambda i: i.isNotNull())


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `license_sentences` and `licenses`, both arrays, in place of such columns.

    Every row stays, repeated ones included; NULL and empty texts have empty arrays. Where the
    longer of two rules that start alike applies, the shorter one is left out. Sentences may be
    wrapped over lines, or each line may be a sentence without a full stop.
    """
    column = F.col(text)
    none = F.array().cast("array<string>")
    tagged = F.regexp_replace(F.regexp_replace(column, SPDX_OPERATOR, "\nSPDX-License-Identifier: "), SPDX_LINE, "\n\n$1\n\n")
    wrapped = _sentence_ids(tagged, SENTENCE_END)
    by_line = _sentence_ids(tagged, SENTENCE_END + r"|\n")
    sentences = F.when(column.rlike(MARKERS), F.when(F.size(wrapped) >= F.size(by_line), wrapped).otherwise(by_line))
    x = docs.withColumn("license_sentences", F.coalesce(sentences, none))
    sequence = F.concat(F.lit(" "), F.array_join("license_sentences", "  "), F.lit(" "))
    stated = [
        F.when(sequence.contains(" " + "  ".join(rule) + " ") & ~_longer_applies(sequence, rule), F.array(F.lit(name)))
        .otherwise(none)
        for name, rule in RULES
    ]
    return x.withColumn("licenses", F.array_distinct(F.concat(*stated)))


def _longer_applies(sequence: Column, rule: tuple[str, ...]) -> Column:
    longer = [r for _, r in RULES if len(r) > len(rule) and r[: len(rule)] == rule]
    return reduce(lambda a, r: a | sequence.contains(" " + "  ".join(r) + " "), longer, F.lit(False))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states, with the sentences that state them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_licenses(docs)
    return found.select("doc_id", "licenses", "license_sentences", (F.size("licenses") > 0).alias("licensed"))
