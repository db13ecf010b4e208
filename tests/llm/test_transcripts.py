from itertools import product

import numpy as np
import pytest

from rarescreen.llm.transcripts import (
    TurnModel,
    fit_turn_model,
    parse_transcripts,
    viterbi,
)
from rarescreen.runtime import create_small_table
from tests.llm.samples import get_physical_plan, with_conflicting_columns

LABELLED_SCHEMA = "transcript string, openings array<struct<line: int, role: string>>"
# All chat turns in this file are synthetic test data.
GREETING = [("user", "Hello?"), ("assistant", "Hi.\nHow can I help?"), ("user", "Bye.")]


@pytest.mark.parametrize("gap", ["\n", "\n\n", "\r\n"])
@pytest.mark.parametrize(
    "user, assistant",
    [
        ("User: ", "Assistant: "),
        ("Q: ", "A: "),
        ("### Instruction:\n", "### Response:\n"),
        ("**Human:** ", "**AI:** "),
        ("<|user|>\n", "<|assistant|>\n"),
        ("[10:01] <robin> ", "[10:02] <kim> "),
    ],
)
def test_prior_model_parses_common_formats(user, assistant, gap):
    role_markers = {"user": user, "assistant": assistant}
    transcript = gap.join(role_markers[role] + text for role, text in GREETING)
    assert TurnModel.prior().turns(transcript) == GREETING


def test_marker_like_lines_do_not_start_new_turn():
    answer = "Like this:\n```\nUser: ping\n```\nNote: it is case-blind.\nQ: stands for question"
    transcript = (
        f"User: How?\n\nAssistant: {answer}\n\nUser: Thanks.\n\nAssistant: Sure."
    )
    assert TurnModel.prior().turns(transcript)[1:3] == [
        ("assistant", answer),
        ("user", "Thanks."),
    ]


def test_infers_unmarked_turn_from_adjacent_turns():
    turns = TurnModel.prior().turns(
        "User: Hello?\n\nHi.\nHow can I help?\n\nUser: Bye."
    )
    assert turns == GREETING


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(20):
        initial, transitions, emissions = (
            rng.normal(size=shape) for shape in (3, (3, 3), (6, 3))
        )
        best_path = max(
            product(range(3), repeat=6),
            key=lambda p: initial[p[0]]
            + transitions[p[:-1], p[1:]].sum()
            + emissions[range(6), p].sum(),
        )
        assert viterbi(initial, transitions, emissions) == list(best_path)
    assert viterbi(np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))) == [0, 0, 0]


def test_fit_learns_assistant_first_turn_order(spark):
    turn_starts = [(0, "assistant"), (1, "user"), (2, "assistant")]
    rows = [("Kim: Welcome.\nRobin: It broke.\nKim: Sorry.", turn_starts)] * 50
    rows += [(None, None), ("", []), ("A: b\nc", [(0, None), (9, "user"), None])]
    unseen_transcript = "Sam: Good day.\nAlex: My parcel is late."
    assert [role for role, _ in TurnModel.prior().turns(unseen_transcript)] == [
        "user",
        "assistant",
    ]
    model = fit_turn_model(create_small_table(spark, rows, LABELLED_SCHEMA))
    assert [role for role, _ in model.turns(unseen_transcript)] == ["assistant", "user"]


def test_renders_edge_case_transcripts_without_shuffle(spark):
    texts = [None, "", " \n\n", "no marker", "no marker", "User: a<|im_end|>"]
    texts += ["Q: a\nA: b\n" * 5000]
    df = with_conflicting_columns(
        create_small_table(spark, enumerate(texts), "no int, transcript string")
    )
    parsed_df = parse_transcripts(df)
    assert parsed_df.columns == [
        *df.columns,
        "chat",
    ] and "Exchange" not in get_physical_plan(parsed_df)
    rows = sorted(parsed_df.select("no", "turns", "chat").collect())
    assert [len(row.turns) for row in rows] == [0, 0, 0, 1, 1, 1, 10_000]
    assert [row.chat for row in rows[2:4]] == [
        "",
        "<|im_start|>user\nno marker<|im_end|>\n",
    ]
    assert rows[5].chat.count("<|im_end|>") == 1


def test_handles_empty_input(spark):
    empty_df = create_small_table(spark, [], LABELLED_SCHEMA)
    assert (fit_turn_model(empty_df).counts == TurnModel.prior().counts).all()
    assert parse_transcripts(empty_df).isEmpty()
