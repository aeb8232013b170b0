"""Test that each corpus pipeline stage transforms the output of the previous stage."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from marginscope.sources.files import table_path
from marginscope.sources.scratch import stage
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    generate_text,
    with_conflicting_columns,
    words_of,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

JUNK, COPY, REWRAPPED, QUOTING, LONG = range(100, 105)


@pytest.fixture
def data_dir(frame, tmp_path):
    """Write synthetic prose with injected duplicates and junk deliberately built from such prose."""
    rng = random.Random(6)
    texts = {
        doc_id: "\n".join(generate_text(rng, 60) for _ in range(rng.randrange(2, 30)))
        for doc_id in range(60)
    }
    texts |= {
        doc_id: generate_text(rng, 200).replace(" ", " ## ")
        for doc_id in [*range(60, 80), JUNK]
    }
    texts |= {COPY: texts[1], REWRAPPED: texts[2].replace("\n", " ")}
    texts[QUOTING] = f"{generate_text(rng, 150)}\n{texts[3].splitlines()[0]}"
    texts[LONG] = "\n".join(generate_text(rng, 60) for _ in range(400))
    texts |= {200: None, 201: "", None: generate_text(rng, 200)}
    rows = [
        (doc_id, text, None, rng.choice(["web", "books", None]), None)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(frame(DOCUMENT_SCHEMA, [*rows, rows[0]]))
    docs.withColumn("removed_lines", lit(1)).write.parquet(
        table_path(tmp_path, "documents")
    )
    labels = [(doc_id, 1) for doc_id in range(50)] + [
        (JUNK, 0),
        (55, None),
        (None, 1),
        (1, 1),
    ]
    frame("doc_id long, quality int", labels).write.parquet(
        table_path(tmp_path, "labels")
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, data_dir, monkeypatch):
    outputs = []

    def stage_and_capture(docs):
        staged_df = stage(docs)
        outputs.append(staged_df.collect())
        return staged_df

    monkeypatch.setattr(corpus_pipeline, "stage", stage_and_capture)
    corpus_pipeline.run(spark, data_dir)
    filtered, line_deduped, doc_deduped, mixed, packed = outputs
    id_counts = [Counter(row.doc_id for row in rows) for rows in outputs]

    assert id_counts[0] == Counter(
        [*range(60), 0, COPY, REWRAPPED, QUOTING, LONG, None]
    )
    assert id_counts[0] - id_counts[1] == {COPY: 1} and id_counts[1] - id_counts[2] == {
        REWRAPPED: 1
    }
    [quoting_doc] = (row for row in line_deduped if row.doc_id == QUOTING)
    assert "\n" not in quoting_doc.text and quoting_doc.n_chars == len(quoting_doc.text)
    for row in (*filtered, *line_deduped, *doc_deduped, *mixed):
        assert row[5:] == (*CONFLICTING_COLUMNS, 1)

    deduped_tokens, mixed_tokens = (
        sum(len(words_of(row.text)) for row in rows) for rows in (doc_deduped, mixed)
    )
    assert (
        set(mixed) <= set(doc_deduped)
        and abs(mixed_tokens - 1.5 * deduped_tokens) < 15_000
    )
    assert (
        set(id_counts[4]) == set(id_counts[3])
        and sum(chunk.size for chunk in packed) == mixed_tokens
    )
    assert max(Counter((chunk.bin_id, chunk.doc_id) for chunk in packed).values()) == 1


@pytest.mark.parametrize("name, apply_stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, frame, tiny_dir, name, apply_stage):
    assert apply_stage(spark, frame(DOCUMENT_SCHEMA, []), tiny_dir).count() == 0
