"""Conversation repair, against a search over all edits.  All turns are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from touchline.llm import conversations


def cheapest(turns):
    """(cost, letters, repaired lines) of the best repair, found by trying all edits."""
    best = None

    def extend(i, roles, cost, letters, inserted, lines):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, letters, lines), (cost, letters, lines))
        if inserted < 2:
            for role in ("user", "assistant"):
                extend(i, roles + role[0], cost + 2, letters + "I", inserted + 1, (*lines, (role, "")))
        if i < len(turns):
            turn = turns[i]
            if turn["fault"] not in ("blank", "duplicate"):
                cut = turn["fault"] == "truncated"
                extend(i + 1, roles + turn["role_before"][:1], cost + cut, letters + "K", 0, (*lines, (turn["role_before"], turn["text"])))
                for role in ("user", "assistant"):
                    extend(i + 1, roles + role[0], cost + cut + 2, letters + "R", 0, (*lines, (role, turn["text"])))
            extend(i + 1, roles, cost + 3, letters + "D", 0, lines)

    extend(0, "", 0, "", 0, ())
    return best


@pytest.mark.parametrize("agree", [1, 64])
def test_repair_is_the_cheapest(monkeypatch, agree):
    monkeypatch.setattr(conversations, "AGREE", agree)
    rng = random.Random(agree)
    for _ in range(60):
        texts = rng.choices(["Yes.", "No!", "because", "Why?", " "], k=rng.randint(0, 4))
        roles = rng.choices(["user", "assistant", "system", "tool"], [4, 4, 2, 1], k=len(texts))
        turns = list(conversations._faults(iter({"role_before": r, "text": t} for r, t in zip(roles, texts, strict=True))))
        edits = list(conversations.repaired(iter(turns)))
        _, letters, lines = cheapest(turns)
        assert "".join(e.letter for e in edits) == letters
        assert tuple((e.role, e.row["text"] if e.row else "") for e in edits if e.letter != "D") == lines


def test_summary_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (2, 0, "assistant", "Hello."), (2, 4, "assistant", "Hello."), (2, 5, "user", "and"), (2, 6, None, None),
        (None, None, "user", "Hi."), (None, 3, "user", "Hi."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as edit")
    found = {r.conv_id: r for r in conversations.repair_summary(turns).collect()}
    assert (found[1].audit, found[1].cost, found[1].gaps, found[1].illegal) == ("KK", 0, 0, 0)
    odd = found[2]
    # The first reply follows an inserted question; its repeat and the empty turn go, and so does the unfinished question.
    assert (odd.gaps, odd.blank, odd.duplicate, odd.truncated, odd.illegal) == (3, 1, 1, 1, 2)
    assert (odd.audit, odd.cost) == ("IKDDD", 11)
    assert (found[None].audit, found[None].duplicate) == ("DD", 1) or found[None].cost == 5


def test_long_conversation_streams_and_repeats_exactly(spark):
    turns = spark.range(30_000).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    edits = conversations.repair_turns(turns.where("turn != 10001"))
    counts = {r.edit: r["count"] for r in edits.groupBy("edit").count().collect()}
    assert counts == {"K": 29_999, "I": 1}
    assert conversations.repair_summary(turns.limit(0)).count() == 0
