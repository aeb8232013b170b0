"""Test secret scanning. All credentials are synthetic test data."""

import random
import string

import pytest
from pyspark.sql.functions import lit

from marginscope.llm.secrets import find_candidates, fit_secret_forest, scan_secrets
from marginscope.sources.files import create_literal_df
from tests.comparison import assert_rows, physical_plan
from tests.llm.corpora import generate_text, with_conflicting_columns

FILE_SCHEMA = "doc_id long, text string, path string"


def make_labelled_files(spark, seed, num_files):
    """Generate labelled files with one candidate each.

    False positives differ from secrets only in format, surrounding context or file path.
    """
    rng = random.Random(seed)
    rows = []
    for doc_id in range(num_files):
        key = "7a" + "".join(rng.choices(string.ascii_letters + string.digits, k=30))
        placeholder = "_".join(
            rng.choices(["your", "token", "here", "example", "value"], k=5)
        )
        line, path, is_secret = rng.choice(
            [
                *[(f'token = "{key}"', "app/settings.py", True)] * 2,
                (f'token = "{placeholder}"', "app/settings.py", False),
                (f'checksum = "{key}"', "app/settings.py", False),
                (f'token = "{key}"', "tests/fixtures.py", False),
            ]
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 9)} {line} {generate_text(rng, 9)}",
                path,
                is_secret,
            )
        )
    return create_literal_df(spark, rows, f"{FILE_SCHEMA}, truth boolean")


@pytest.fixture(scope="module")
def forest(spark):
    files = make_labelled_files(spark, 1, 600)
    findings = find_candidates(files).join(files.select("doc_id", "truth"), "doc_id")
    null_row = findings.limit(1).select(
        *(lit(None).cast(dtype) for _, dtype in findings.dtypes)
    )
    return fit_secret_forest(findings.union(null_row), "truth", sample_rows=500)


def test_held_out_accuracy_without_python_udfs(spark, forest):
    files = make_labelled_files(spark, 2, 300)
    scanned = scan_secrets(files, forest)
    assert not any(
        operator in physical_plan(scanned) for operator in ("Python", "Arrow", "UDF")
    )
    predictions = (
        scanned.join(files, "doc_id").select("score", "is_secret", "truth").collect()
    )
    assert len(predictions) == 300 and all(0 <= row.score <= 1 for row in predictions)
    assert sum(row.is_secret == row.truth for row in predictions) >= 294


def test_extracts_candidates_with_spans_and_context(frame):
    expected = [
        "p@ss-word!",
        "ab12cd34",
        "lowercase",
        "QUJDREVGR0hJSktMTU5PUFFS==",
        "ab12cd34",
    ]
    text = "😀 pw: '{}' é {} key={}\n{} short1 ordinary 123456789 {}".format(*expected)
    candidates = (
        find_candidates(frame(FILE_SCHEMA, [(1, text, "a")])).orderBy("start").collect()
    )
    assert [row.candidate for row in candidates] == expected
    assert [text[row.start : row.end] for row in candidates] == expected
    assert (candidates[1].before, candidates[1].after) == ("' é ", " key=")


def test_unquoted_values_are_not_truncated(frame):
    # These passwords and tokens are synthetic test data.
    cases = [
        ("passwd={} next", "Ab3xYz!9f0"),
        ("passwd={}\n", "Ab3xYzQw7!9f0"),
        ("run 'passwd={}'", "$ecr.et&p#ss;é"),
        ("password = {}", "open!sesame"),
        ("password: {}", "Ab3xYz!9f0"),
        ("Uid=me;Pwd={};Server=localhost", "Ab3xYz!9f0", "localhost"),
        ("/?user=me&token={}", "ab12cd34ef56"),
        ("key={}", "a!" * 100_000),
    ]
    texts = [case[0].format(case[1]) for case in cases]
    candidates = find_candidates(
        frame(FILE_SCHEMA, [(n, text, "a") for n, text in enumerate(texts)])
    )
    expected = [
        (n, value, texts[n].index(value), texts[n].index(value) + len(value))
        for n, (_, *values) in enumerate(cases)
        for value in values
    ]
    assert_rows(candidates.select("doc_id", "candidate", "start", "end"), expected)


def test_handles_edge_cases(frame, forest):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, "ab12cd34", None),
        (3, "x ab12cd34", "a"),
        (3, "x ab12cd34", "a"),
        (3, "ef56gh78 x", "a"),
        (4, "word " * 100_000 + "a1" * 100_000, "a"),
    ]
    scanned = scan_secrets(with_conflicting_columns(frame(FILE_SCHEMA, rows)), forest)
    spans = scanned.where("score BETWEEN 0 AND 1").select("doc_id", "start", "end")
    assert_rows(spans, [(None, 0, 8), (3, 2, 10), (3, 0, 8), (4, 500_000, 700_000)])
    assert_rows(scan_secrets(frame(FILE_SCHEMA, []), forest), [])


def test_flags_all_candidates_without_training_data(frame):
    empty_df = find_candidates(frame(FILE_SCHEMA, [])).withColumn(
        "is_secret", lit(True)
    )
    scanned = scan_secrets(
        frame(FILE_SCHEMA, [(1, "ab12cd34", "a")]), fit_secret_forest(empty_df)
    )
    assert_rows(scanned.select("score", "is_secret"), [(1.0, True)])
