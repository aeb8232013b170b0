"""Test licence scanning against brute-force matching of every template on every line range."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit

from marginscope.llm.license_templates import STANDARD_NOTICES
from marginscope.llm.licenses import scan_licenses
from marginscope.llm.queries import license_notices
from tests.comparison import assert_rows, collect_sorted_rows, run_sql
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TEXT_SCHEMA,
    edited,
    generate_text,
    with_conflicting_columns,
)

BSD_LICENSE = """Copyright (c) The Regents of the University of California.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE.
"""
GNU_HEADER = """# This {} is free software; you can redistribute it and/or modify
# it under the terms of the GNU {} Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version.
"""


def dice(left, right):
    left, right = (set(itertools.pairwise(text.split())) for text in (left, right))
    return 2 * len(left & right) / (len(left) + len(right))


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_size_pruning_does_not_drop_matches(frame, min_dice):
    rng = random.Random(8)
    templates = [
        (f"L{size}", generate_text(rng, size)) for size in (4, 7, 12, 20, 35, 60, 110)
    ]
    rows, expected = [], []
    for doc_id in range(150):
        notice = edited(rng, rng.choice(templates)[1], rng.randrange(12)).split()
        wrapped = "".join(word + rng.choice("\n" + " " * 12) for word in notice)
        lines = f"{generate_text(rng, 30)}\n{wrapped}\n{generate_text(rng, 5)}".split(
            "\n"
        )
        line_ranges = itertools.combinations(range(len(lines) + 1), 2)
        best_score = max(
            dice(" ".join(lines[start:end]), text)
            for start, end in line_ranges
            for _, text in templates
        )
        rows.append((doc_id, "\n".join(lines)))
        expected.append((doc_id, best_score if best_score >= min_dice else None))
    assert 30 < sum(best_score is not None for _, best_score in expected) < 145
    result = scan_licenses(frame(TEXT_SCHEMA, rows), templates, min_dice)
    assert_rows(result.select("doc_id", "dice"), expected)


def test_each_standard_notice_matches_its_own_license(frame):
    result = scan_licenses(frame("wanted string, text string", STANDARD_NOTICES))
    assert_rows(result.selectExpr("license = wanted", "dice").distinct(), [(True, 1.0)])


def test_identifies_real_world_license_headers(frame):
    third_clause = BSD_LICENSE[
        BSD_LICENSE.index("3. Neither") : BSD_LICENSE.index("THIS SOFTWARE")
    ]
    rows = [
        ("BSD-3-Clause", BSD_LICENSE),
        ("BSD-2-Clause", BSD_LICENSE.replace(third_clause, "")),
        ("AGPL-3.0", GNU_HEADER.format("program", "Affero General", "3")),
        ("GPL-3.0", GNU_HEADER.format("program", "General", "3")),
        ("GPL-3.0", GNU_HEADER.format("library", "General", "3")),
        ("GPL-2.0", GNU_HEADER.format("library", "General", "2")),
        ("LGPL-3.0", GNU_HEADER.format("program", "Lesser General", "3")),
        ("LGPL-3.0", GNU_HEADER.format("library", "Lesser General", "3")),
        ("LGPL-2.1", GNU_HEADER.format("library", "Lesser General", "2.1")),
    ]
    result = scan_licenses(frame("wanted string, text string", rows))
    assert result.where("license = wanted").count() == len(rows)


@pytest.mark.parametrize(
    "name, ending",
    [("MIT", "DEALINGS IN THE SOFTWARE."), ("ISC", "PERFORMANCE OF THIS SOFTWARE.")],
)
def test_short_license_match_extends_to_last_line(frame, name, ending):
    [text] = [text for _, text in STANDARD_NOTICES if text.endswith(ending)]
    matches = scan_licenses(frame(TEXT_SCHEMA, [(1, f"Intro\n{text}\nBody")])).select(
        inline("matches")
    )
    assert_rows(matches, [(name, 1.0, 1, len(text.splitlines()))])


def test_normalises_and_locates_multiple_notices(frame):
    text = "Intro\n# RELEASED under the\n\n#  “MIT” licence!\nBody\n© 2020 Us. All rights reserved"
    matches = scan_licenses(frame(TEXT_SCHEMA, [(1, text)])).select(inline("matches"))
    assert_rows(matches, [("MIT", 1.0, 1, 3), ("LicenseRef-Proprietary", 1.0, 5, 5)])


def test_detects_notice_between_other_sentences(frame):
    text = "Some words of prose come first. Licensed under CC BY-NC 4.0. And more prose follows."
    matches = scan_licenses(frame(TEXT_SCHEMA, [(1, text)])).select(inline("matches"))
    assert_rows(matches, [("CC-BY-NC-4.0", 1.0, 0, 0)])


def test_handles_edge_case_rows_and_conflicting_column_names(frame):
    notice = "Released under the MIT License.\n"
    long_text = "a b\n" * 50_000 + notice * 500
    rows = [(1, None), (2, ""), (None, notice), (None, notice), (3, long_text)]
    docs = with_conflicting_columns(frame(TEXT_SCHEMA, rows)).withColumn(
        "license", lit(0)
    )
    result = (
        scan_licenses(docs)
        .withColumn("matches", F.size("matches"))
        .drop("text", "dice")
    )
    expected = [
        (1, None, 0),
        (2, None, 0),
        (None, "MIT", 1),
        (None, "MIT", 1),
        (3, "MIT", 500),
    ]
    assert_rows(
        result,
        [
            (doc_id, *CONFLICTING_COLUMNS, name, count)
            for doc_id, name, count in expected
        ],
    )
    assert_rows(scan_licenses(frame(TEXT_SCHEMA, [])), [])


def test_sample_corpus_detections_match_keyword_search(spark, sample_dir):
    sql = (
        "SELECT doc_id, regexp_matches(text, 'License|rights reserved') FROM documents"
    )
    result = license_notices(spark, sample_dir).selectExpr(
        "doc_id", "license IS NOT NULL"
    )
    assert_rows(result, collect_sorted_rows(run_sql(sql, sample_dir)))
