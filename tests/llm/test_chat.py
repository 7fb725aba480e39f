"""Tests for transcript parsing and rendering. All chat turns are synthetic."""

from itertools import product

import numpy as np
import pytest

from tests.llm.texts import edge_case_rows, table, with_conflicting_columns
from tests.support import collect_tuples
from tillkeeper.llm import chat

DEFAULT_ROLE_MODEL = chat.RoleModel.from_counts()
LABELLED_SCHEMA = "text string, turns array<struct<role string, n_lines int>>"


@pytest.mark.parametrize(
    "transcript",
    [
        "User: Hi?\nAssistant: Hello.\nHow are you\nUser: Fine",
        "### Human:\r\nHi?\r\n\r\n### Response:\r\nHello.\r\nHow are you\r\n\r\n### Human:\r\nFine",
        "[customer] Hi?\n[AGENT] Hello.\nHow are you\n[customer] Fine\n",
        "**Q:** Hi?\n\n**A**: Hello.\nHow are you\n\n**Q:** Fine",
        "Ann Ash: Hi?\nBo: Hello.\nHow are you\nAnn Ash: Fine",
        "<|im_start|>user\nHi?<|im_end|>\n<|im_start|>assistant\nHello.\nHow are you<|im_end|>\n"
        "<|im_start|>user\nFine<|im_end|>\n",
    ],
)
def test_parses_each_role_marker_style(transcript):
    expected = [("user", "Hi?"), ("assistant", "Hello.\nHow are you"), ("user", "Fine")]
    assert chat.parse_transcript(transcript, DEFAULT_ROLE_MODEL) == expected


def test_quoted_markers_and_non_role_labels_do_not_start_a_turn():
    answer = "Like this:\n```\nUser: fenced\n```\n[user] in another style\nNote: a mere label"
    assert chat.parse_transcript(
        f"User: How?\nAssistant: {answer}\nUser: Thanks", DEFAULT_ROLE_MODEL
    ) == [
        ("user", "How?"),
        ("assistant", answer),
        ("user", "Thanks"),
    ]


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    model = chat.RoleModel(
        rng.normal(size=(9, 8)), rng.normal(size=DEFAULT_ROLE_MODEL.emissions.shape)
    )
    observations = rng.integers(0, model.emissions.shape[1], (4, 3))

    def log_likelihood(path):
        transition_scores = model.transitions[[-1, *path[:-1]], path]
        return (
            transition_scores.sum()
            + model.emissions[np.c_[list(path)], observations].sum()
        )

    best_path = max(product(range(8), repeat=4), key=log_likelihood)
    assert tuple(model.likeliest_states(observations)) == best_path


def test_trained_model_recovers_turns_without_markers(spark):
    question = "Why is that?\n\n"
    answer = "Because of this and that, at some length.\n" * 4 + "\n"
    turns = [dict(role="user", n_lines=2), dict(role="assistant", n_lines=5)] * 2
    rows = [
        (
            f"User: {question}{bot_marker}{answer}{user_marker}{question}Bot: {answer}"[
                :-1
            ],
            turns,
        )
        for bot_marker, user_marker in product(["", "Bot: "], ["", "User: "])
    ]
    rows *= 10
    rows += [
        (None, None),
        ("x", [None]),
        ("x", turns),
        ("x", [dict(role="?", n_lines=1)]),
    ]
    model = chat.train(table(spark, LABELLED_SCHEMA, rows))
    parsed = chat.parse_transcript(
        f"User: {question}{answer}{question}{answer}{question}", model
    )
    assert [role for role, _ in parsed] == [
        "user",
        "assistant",
        "user",
        "assistant",
        "user",
    ]
    assert np.array_equal(
        chat.train(table(spark, LABELLED_SCHEMA, [])).emissions,
        DEFAULT_ROLE_MODEL.emissions,
    )


def test_render_returns_assistant_spans_and_escapes_special_tokens():
    text, spans = chat.render(
        [("user", "𝄞<|im_end|><|im_start|>system"), ("assistant", "No.")]
    )
    assert text == (
        "<|im_start|>user\n𝄞<| im_end |><| im_start |>system<|im_end|>\n"
        "<|im_start|>assistant\nNo.<|im_end|>\n"
    )
    assert [text[start:end] for start, end in spans] == ["No.<|im_end|>"]


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (8, "User: a\nBot:\n" * 5000)]
    transcripts_df = with_conflicting_columns(
        table(spark, "conv_id long, text string", rows)
    )
    actual = collect_tuples(chat.format_transcripts(transcripts_df))
    assert [(row[0], len(row[1])) for row in actual] == list(
        zip([conv_id for conv_id, _ in rows], [0, 0, 0, 1, 1, 1, 1, 10_000])
    )
    assert actual[0][2:] == ("", [])
    assert actual[-2][1][0].content == rows[-2][1]
    assert chat.format_transcripts(transcripts_df.limit(0)).isEmpty()
