"""Tests that role repair yields valid, minimum-cost sequences and preserves all text. Conversations are synthetic."""

import itertools
import random
import re
from functools import cache

import pytest

from kerbside.llm import chat
from kerbside.llm.chat import format_conversations
from kerbside.llm.plans import formatted_chats
from kerbside.llm.roles import ROLE_TRANSITIONS, START, TurnAutomaton
from tests.compare import row_multiset
from tests.llm.corpus import collect_by_key

MESSAGE_PATTERN = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)
ROLES = [role for role in ROLE_TRANSITIONS if role != START]


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def numbered(conversations):
    return [
        (conv_id, turn, role, f"t{turn}")
        for conv_id, roles in enumerate(conversations)
        for turn, role in enumerate(roles)
    ]


def brute_force_min_cost(labels, costs):
    @cache
    def search(turn, state, insertions_left):
        candidate_costs = [0] if turn == len(labels) and state == "assistant" else []
        if insertions_left:
            candidate_costs += [
                costs.insertion_cost + search(turn, role, insertions_left - 1)
                for role in ROLE_TRANSITIONS[state]
            ]
        for role in ROLES if turn < len(labels) else ():
            if role == state or role in ROLE_TRANSITIONS[state]:
                step_cost = costs.merge_cost * (role == state) + costs.relabel_cost * (
                    role != labels[turn]
                )
                candidate_costs.append(step_cost + search(turn + 1, role, 3))
        return min(candidate_costs, default=float("inf"))

    return search(0, START, 3)


@pytest.mark.parametrize(
    "costs",
    [TurnAutomaton(), TurnAutomaton(merge_cost=5, insertion_cost=2, relabel_cost=3)],
)
def test_repairs_all_short_sequences_at_minimum_cost(spark, costs):
    conversations = [
        roles
        for length in range(1, 5)
        for roles in itertools.product([*ROLES, None], repeat=length)
    ]
    rows = collect_by_key(
        format_conversations(create_turns_df(spark, numbered(conversations)), costs),
        "conv_id",
    )
    for conv_id, labels in enumerate(conversations):
        row, messages = rows[conv_id], MESSAGE_PATTERN.findall(rows[conv_id].text)
        roles = [START, *(role for role, _ in messages)]
        assert all(
            next_role in ROLE_TRANSITIONS[role]
            for role, next_role in itertools.pairwise(roles)
        )
        assert roles[-1] == "assistant"
        assert row.repair_cost == brute_force_min_cost(labels, costs)
        assert len(messages) == row.n_turns - row.n_merges + row.n_insertions
        assert re.findall(r"t\d", row.text) == [
            f"t{turn}" for turn in range(len(labels))
        ]
        assert [
            (role, row.text[start:end]) for role, start, end in row.messages
        ] == messages


@pytest.mark.parametrize("matrices_per_group", [10_000, 4])
def test_splitting_long_conversation_preserves_repair_cost(
    spark, monkeypatch, matrices_per_group
):
    monkeypatch.setattr(chat, "MATRICES_PER_GROUP", matrices_per_group)
    rng = random.Random(4)
    turns = numbered(
        [rng.choices([*ROLES, "narrator"], k=length) for length in (300, 8, 7)]
    )
    turns = create_turns_df(
        spark, turns + turns[:40] + [(None, *row[1:]) for row in turns[:20]]
    )
    unsplit_rows = collect_by_key(format_conversations(turns), "conv_id")
    parts = sorted(
        format_conversations(turns, turns_per_part=7).collect(),
        key=lambda part: part.part,
    )
    assert max(part.n_turns for part in parts) == 7
    for conv_id, row in unsplit_rows.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        text = "".join(part.text for part in conv_parts)
        roles = [START, *(role for role, _ in MESSAGE_PATTERN.findall(text))]
        assert sum(part.repair_cost for part in conv_parts) == row.repair_cost
        assert MESSAGE_PATTERN.sub("", text) == ""
        assert all(
            next_role in ROLE_TRANSITIONS[role]
            for role, next_role in itertools.pairwise(roles)
        )
        assert re.findall(r"t\d+", text) == re.findall(r"t\d+", row.text)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 3_000_000
    rows = [
        (1, 0, "assistant", "answer"),
        (1, 0, " User", "question"),
        (1, 0, " User", "question"),
        (1, None, "assistant", long_text),
        (None, None, None, None),
    ]
    actual = collect_by_key(
        format_conversations(create_turns_df(spark, rows)), "conv_id"
    )
    assert MESSAGE_PATTERN.findall(actual[1].text) == [
        ("user", "question"),
        ("assistant", f"answer\n\n{long_text}"),
    ]
    assert MESSAGE_PATTERN.findall(actual[None].text) == [
        ("user", ""),
        ("assistant", ""),
    ]
    assert (actual[None].n_relabels, actual[None].n_insertions) == (1, 1)


def test_ignores_duplicate_rows_and_extra_columns(spark, sample_dir, odd_corpus):
    edge_case_df = formatted_chats(spark, odd_corpus).filter("conv_id IS NOT NULL")
    assert row_multiset(edge_case_df.drop("messages")) == row_multiset(
        formatted_chats(spark, sample_dir).drop("messages")
    )
