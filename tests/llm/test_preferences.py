"""Test preference pair formatting. All chat turns are synthetic."""

import os
import random
from base64 import b64encode

import pytest

from marginscope.llm.preferences import (
    SECTIONS,
    ChatTemplate,
    load_encoding,
    render_preferences,
    split_preferences,
)
from tests.comparison import assert_rows
from tests.llm.corpora import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("<<", ">>")


@pytest.fixture(scope="module")
def rank_file(tmp_path_factory):
    """Write a BPE vocabulary of all single bytes plus one merge, and return its path."""
    tokens = [bytes([code]) for code in range(256)] + [b"ye"]
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (b64encode(t), n) for n, t in enumerate(tokens))
    )
    return str(path)


def render_turns(turns):
    return "".join(f"<<{role}\n{text}>>\n" for role, text in turns)


def test_matches_python_reference_and_tokens_round_trip(frame, rank_file, as_if_large):
    rng = random.Random(4)

    def make_conversation():
        texts = rng.choices(["yes é", "no >> 😀"], [9, 1], k=rng.randrange(1, 12))
        return [
            (("user", "assistant")[turn % 2], text) for turn, text in enumerate(texts)
        ]

    pairs = [(make_conversation(), make_conversation()) for _ in range(60)]
    input_dfs = (
        frame(
            TURN_SCHEMA,
            [
                (n, t, *turn)
                for n, conv in enumerate(convs)
                for t, turn in enumerate(conv)
            ],
        )
        for convs in zip(*pairs)
    )
    split_df = split_preferences(*input_dfs, turns_per_row=4)
    rows = (
        render_preferences(split_df, MINIMAL_TEMPLATE, rank_file)
        .orderBy("part")
        .collect()
    )
    encoding = load_encoding(MINIMAL_TEMPLATE, rank_file)
    for pair_id, (chosen, rejected) in enumerate(pairs):
        parts = [row for row in rows if row.pair_id == pair_id]
        prefix_len = len(os.path.commonprefix([chosen, rejected]))
        assert sum(part.shared_turns for part in parts) == prefix_len
        responses = {}
        for section, turns in zip(
            SECTIONS, (chosen[:prefix_len], chosen[prefix_len:], rejected[prefix_len:])
        ):
            ids, mask = (
                sum((p[section + suffix] for p in parts), [])
                for suffix in ("_ids", "_mask")
            )
            section_text = "".join(part[section] for part in parts)
            assert section_text == encoding.decode(ids) == render_turns(turns)
            assert ids.count(encoding.encode_single_token(">>")) == len(turns)
            assistant_texts = [
                text + ">>" for role, text in turns if role == "assistant"
            ]
            responses[section] = "" if section == "prompt" else "".join(assistant_texts)
            loss_tokens = [
                token for token, in_loss in zip(ids, mask, strict=True) if in_loss
            ]
            assert encoding.decode(loss_tokens) == responses[section]
        assert {part.usable for part in parts} == {
            bool(responses["chosen"] and responses["rejected"])
        }


def test_handles_edge_cases(frame, rank_file):
    long_text = "long " * 100_000
    shared_turns = [
        (1, 0, "user", "same"),
        (2, 0, None, None),
        (None, 0, "user", "nobody's"),
    ]
    shared_turns.append((1, None, "user", "late"))
    chosen = [
        (2, 1, "assistant", "b"),
        (2, 1, "assistant", "a"),
        (3, None, "assistant", long_text),
    ]
    rejected = [(2, 1, "assistant", "a")]
    tables = shared_turns * 2 + chosen, shared_turns + rejected
    input_dfs = (with_conflicting_columns(frame(TURN_SCHEMA, rows)) for rows in tables)
    result = render_preferences(
        split_preferences(*input_dfs), MINIMAL_TEMPLATE, rank_file
    )
    responses = [("assistant", "a"), ("assistant", "b")]
    assert_rows(
        result.select("pair_id", "usable", *SECTIONS),
        [
            (1, False, render_turns([("user", "same"), ("user", "late")]), "", ""),
            (
                2,
                True,
                render_turns([("unknown", "")]),
                render_turns(responses),
                render_turns(responses[:1]),
            ),
            (3, False, "", render_turns([("assistant", long_text)]), ""),
        ],
    )


def test_empty_input_returns_no_rows(frame, rank_file):
    empty_df = frame(TURN_SCHEMA, [])
    assert_rows(
        render_preferences(
            split_preferences(empty_df, empty_df), MINIMAL_TEMPLATE, rank_file
        ),
        [],
    )
