"""Conversation repair against a search through all ways to edit."""

import random
import re

from touchline.llm.conversations import BLOCK_TURNS, apply_edits, cheapest_edits, repair_conversations, turn_faults

GOOD = re.compile("(s?(ua)+)?")


def all_ways(turns, inserts):
    """(cost, audit) of every way to edit turns given as (initial, fault), with some inserted turns."""
    found = []

    def go(i, roles, cost, audit, inserts):
        if i == len(turns) and GOOD.fullmatch(roles):
            found.append((cost, audit))
        if inserts:
            for role in "ua":
                go(i, roles + role, cost + 3, audit + "I", inserts - 1)
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, roles, cost + 4, audit + "D", inserts)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                go(i + 1, roles + (initial or "-"), cost + extra, audit + "K", inserts)
                for role in "ua":
                    go(i + 1, roles + role, cost + 3 + extra, audit + "R", inserts)

    go(0, "", 0, "", inserts)
    return min(found)


def test_cheapest_edits_equal_a_search_through_all():
    rng = random.Random(6)
    faults = ["", "", "", "truncated", "blank", "duplicate"]
    for _ in range(400):
        turns = [(rng.choice(["s", "u", "u", "a", "a", "x", ""]), rng.choice(faults)) for _ in range(rng.randint(0, 4))]
        assert cheapest_edits(turns) == all_ways(turns, 3), turns


def test_blocks_of_turns_join_without_a_seam(monkeypatch):
    rng = random.Random(7)
    turns = [(rng.choice("suuuaaax"), rng.choice(["", "", "truncated", "blank"])) for _ in range(3 * BLOCK_TURNS)]
    joined = cheapest_edits(turns)
    monkeypatch.setattr("touchline.llm.conversations.BLOCK_TURNS", 10 * BLOCK_TURNS)
    assert joined == cheapest_edits(turns)
    monkeypatch.setattr("touchline.llm.conversations.BLOCK_TURNS", 1)
    assert joined == cheapest_edits(turns)


def test_first_fault_counts():
    turns = [("user", "Hi."), ("user", "Hi."), ("user", " \n"), ("user", " \n"), ("assistant", "Hi. "), ("assistant", "So"), ("assistant", "So")]
    assert turn_faults(turns) == ["", "duplicate", "blank", "blank", "", "truncated", "duplicate"]
    assert apply_edits([("user", "Hi."), ("user", "Yes.")], "KIKI") == [("user", "Hi."), ("assistant", ""), ("user", "Yes."), ("assistant", "")]


def test_repaired_conversations(spark):
    # Made-up chats: a good one, a gap with a wrong role, NULLs, and a system turn alone.
    rows = [
        (1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hi!", 0), (1, 2, "assistant", "Hello.", 0),
        (2, 5, "user", "And now?", 0), (2, 1, "user", "What is tea?", 0), (2, 2, "user", "A drink.", 0),
        (3, None, None, None, 0), (3, None, "user", "Hi", 0), (4, 7, "system", "Be kind.", 0),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    got = {r.conv_id: r for r in repair_conversations(frame).collect()}
    figures = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in got.items()}
    assert figures == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 0, 0, 2, 6, "KIKR"),
        3: (0, 1, 0, 1, 1, 8, "DD"), 4: (0, 0, 0, 0, 0, 4, "D"),
    }
    assert [tuple(t) for t in got[2].repaired] == [("user", "What is tea?"), ("assistant", ""), ("user", "A drink."), ("assistant", "And now?")]
    assert got[3].repaired == [] and repair_conversations(frame.limit(0)).count() == 0
