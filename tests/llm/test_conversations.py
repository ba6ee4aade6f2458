"""Conversation repair against a search over all edits, on small made-up conversations."""

import hashlib
import random
from functools import cache

import pytest

from orderlens.llm import conversations

WHITE = " \t\n\x0b\x0c\r"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def brute_force(rows):
    """The report of one conversation, by trying every edit at every turn."""
    rows = [((t is not None, t or 0), " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda row: (*row[:2], hashlib.sha256(row[2].encode()).hexdigest()))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.rstrip(WHITE)
        faults.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, state, inserted=0):
        options = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        if inserted < 3:
            role = "assistant" if state == "u" else "user"
            cost, marks, out = best(i, NEXT[state, role[0]], inserted + 1)
            options.append((cost + 5, "I" + marks, (f"{role}:", *out)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, marks, out = best(i + 1, state)
            options.append((cost + 2, "D" + marks, out))
            for new, extra, mark in ((role, 0, "K"), ("user", 1, "R"), ("assistant", 1, "R")):
                if faults[i] not in ("b", "d") and (state, new[:1]) in NEXT:
                    cost, marks, out = best(i + 1, NEXT[state, new[:1]])
                    options.append((cost + extra + 5 * (faults[i] == "t"), mark + marks, (f"{new}:{text}", *out)))
        return min(options, default=(10**6, "", ()))

    cost, marks, out = best(0, "")
    places = [p[1] for p, _, _ in rows if p[0]]
    roles = [r[:1] for _, r, _ in rows]
    return (
        max(places) - min(places) + 1 - len(set(places)) if places else 0,
        *(faults.count(f) for f in "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)),
        cost,
        marks,
        hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def talks():
    draw = random.Random(8)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No", "Why?", "", " \n", None, "Fine! ", "漢字"]
    found = {}
    for conv in [None, *range(250)]:
        n = draw.randrange(1, 9)
        found[conv] = [(draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts)) for _ in range(n)]
        found[conv] += [(t, r, f"{i}.") for i, (t, r, _) in enumerate(found[conv][: draw.randrange(5)])]
    return found


@pytest.mark.parametrize("piece_turns", [4096, 2])
def test_reports_equal_a_search_over_all_edits(spark, talks, monkeypatch, piece_turns):
    monkeypatch.setattr(conversations, "PIECE_TURNS", piece_turns)
    rows = [(conv, *turn, "other") for conv, turns in talks.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    found = conversations.conversation_reports(conversations.repair_conversations(turns)).collect()
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    assert {r.conv_id: tuple(r[n] for n in names) for r in found} == {c: brute_force(t) for c, t in talks.items()}
    assert len(found) == len(talks)


def test_a_long_conversation_of_equal_turns(spark):
    turns = spark.range(30_000).selectExpr("1 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    copies = spark.range(20_000).selectExpr("1 AS conv_id", "7L AS turn", "'user' AS role", "'Again.' AS text")
    (found,) = conversations.conversation_reports(conversations.repair_conversations(turns.union(copies))).collect()
    assert (found.gaps, found.duplicate, found.cost, len(found.audit)) == (0, 19_999, 2 * 20_000, 50_000)


def test_no_turns_give_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.conversation_reports(conversations.repair_conversations(empty)).count() == 0
