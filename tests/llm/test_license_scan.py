"""Tests for license detection and inheritance."""

import math
from collections import Counter

from pyspark.sql.functions import xxhash64

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows, create_df
from wardline.llm.license_scan import UNRECOGNISED, match_templates, scan_licenses
from wardline.llm.license_templates import PROPRIETARY
from wardline.sources.scratch import interim_tables

MIT = """Copyright (c) 2024 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""
GPL_HEADER = """/* Copyright 2024 Someone.\r
 * All rights reserved.\r
 * This program is free software; you can redistribute it and/or modify\r
 * it under the terms of the GNU General Public License as published by\r
 * the Free Software Foundation; either version 2 of the License, or\r
 * (at your option) any later version.\r
 *\r
 * This program is distributed in the hope that it will be useful,\r
 * but WITHOUT ANY WARRANTY; without even the implied warranty of\r
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\r
 * GNU General Public License for more details. */\r
int main(void) { return 0; }"""


def test_files_inherit_nearest_license_unless_they_declare_their_own(spark):
    cases = [
        ("repo/LICENSE", MIT, "MIT", "repo/LICENSE"),
        ("repo/src/deep/er/a.py", "print(1)", "MIT", "repo/LICENSE"),
        *[("./repo//b.py", None, "MIT", "repo/LICENSE")] * 2,
        (
            "repo/src/license_check.py",
            "if pilot.has_license(): pass",
            "MIT",
            "repo/LICENSE",
        ),
        ("repo/src/c.c", GPL_HEADER, "GPL-2.0", "repo/src/c.c"),
        (
            "repo/src/d.rs",
            "// SPDX-License-Identifier: BSD-3-Clause",
            "BSD-3-Clause",
            "repo/src/d.rs",
        ),
        (
            "repo/vendor/COPYING.txt",
            "This code is licenced under the Apache Licence, version 2.",
            "Apache-2.0",
            "repo/vendor/COPYING.txt",
        ),
        ("repo/vendor/lib/e.py", "", "Apache-2.0", "repo/vendor/COPYING.txt"),
        ("repo/vendored/f.py", "", "MIT", "repo/LICENSE"),
        (
            "repo/secret/LICENSE.md",
            "Ask our lawyers.",
            UNRECOGNISED,
            "repo/secret/LICENSE.md",
        ),
        ("repo/secret/g.py", "", UNRECOGNISED, "repo/secret/LICENSE.md"),
        (
            "dual/LICENSE-MIT",
            "Licensed under the MIT License.",
            "MIT",
            "dual/LICENSE-MIT",
        ),
        (
            "dual/LICENSE-ISC",
            "Licensed under the ISC License.",
            "ISC",
            "dual/LICENSE-ISC",
        ),
        ("dual/h.py", "", "ISC", "dual/LICENSE-ISC"),
        (
            "other/i.txt",
            f"{generate_text(0, 200_000)}\nLicensed under CC BY-NC 4.0.\n{generate_text(1, 9)}",
            "CC-BY-NC-4.0",
            "other/i.txt",
        ),
        (
            "other/j.txt",
            "Copyright 2024 Someone. All rights reserved.",
            PROPRIETARY,
            "other/j.txt",
        ),
        ("other/k.txt", "The fishing license is sold under the bridge.", None, None),
        (None, "Released under the MIT license", "MIT", None),
        (None, None, None, None),
        ("", "", None, None),
    ]
    rows = [(len(path) if path else None, path, text) for path, text, _, _ in cases]
    actual = scan_licenses(
        with_conflicting_columns(
            create_df(spark, "doc_id long, path string, text string", rows)
        )
    )
    expected = [
        (path, license_id, declared_in, declared_in not in (None, path))
        for path, _, license_id, declared_in in cases
    ]
    assert_rows(actual.select("path", "license", "declared_in", "inherited"), expected)


def test_cosine_similarities_match_reference_tfidf(spark):
    templates = [(f"L{n}", generate_text(n, 12, "a b")) for n in range(4)]
    passages = [generate_text(f"p{n}", 3 + n, "a b c") for n in range(10)]

    def count_terms(text: str) -> Counter:
        return Counter([*(words := text.split()), *zip(words, words[1:])])

    def compute_tfidf(text: str) -> dict:
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(tf)) * (1 + math.log(5 / (1 + doc_freq.get(term, 4))))
            for term, tf in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    similarities = [
        (
            passage,
            license_id,
            sum(
                weight * compute_tfidf(template).get(term, 0)
                for term, weight in compute_tfidf(passage).items()
            ),
        )
        for passage in passages
        for license_id, template in templates
    ]
    passages_df = create_df(spark, "passage string", zip(passages * 2))
    with interim_tables(spark) as save:
        matches = match_templates(passages_df, templates, save).join(
            passages_df.distinct().withColumn("key", xxhash64("passage")), "key"
        )
        assert_rows(
            matches.select("passage", "license", "cosine"),
            [row for row in similarities if row[2]],
            tolerance=1e-8,
        )


def test_handles_empty_input(spark):
    assert (
        scan_licenses(
            create_df(spark, "doc_id long, path string, text string", [])
        ).count()
        == 0
    )
