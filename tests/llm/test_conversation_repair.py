"""Conversation repair against a search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from dwell.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

TURNS = "conv_id long, turn long, role string, text string, position string"
SOUND = re.compile("(s?(ua)+)?")


def cheapest_by_search(turns):
    """Try every choice of edits with at most two inserted turns in each place."""
    best = None
    spots = len(turns) + 1
    for choice in itertools.product("KDua", repeat=len(turns)):
        for inserts in itertools.product(["", "u", "a", "ua", "au"], repeat=spots):
            roles, audit, cost = inserts[0], "I" * len(inserts[0]), 3 * len(inserts[0])
            for (initial, fault), edit, more in zip(turns, choice, inserts[1:]):
                if edit != "D" and fault in ("blank", "duplicate"):
                    break
                roles += {"K": initial, "D": ""}.get(edit, edit) + more
                audit += (edit if edit in "KD" else "R") + "I" * len(more)
                cost += {"K": 0, "D": 4}.get(edit, 3) + 3 * len(more) + 3 * (edit != "D" and fault == "truncated")
                if edit == "K" and not initial:
                    break
            else:
                if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best):
                    best = cost, audit
    return best


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suatu"), st.sampled_from(["", "", "", "blank", "duplicate", "truncated"])), max_size=3))
def test_edits_are_the_cheapest_and_earliest(turns):
    assert cheapest_edits(turns) == cheapest_by_search(turns)


def test_long_conversations_keep_their_pairs():
    assert cheapest_edits([("u", ""), ("a", "")] * 400) == (0, "K" * 800)
    assert cheapest_edits([("u", "")] * 300)[0] == 150 * 3


def report_of(rows):
    """The report of one conversation, worked out from its rows as Python values."""
    rows = sorted(((t, r or "", x or "") for _, t, r, x, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    faults, seen = [], set()
    for _, role, text in rows:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    numbers = [t for t, _, _ in rows if t is not None]
    cost, audit = cheapest_edits([(r[:1], f) for (_, r, _), f in zip(rows, faults)])
    out, left, after = [], iter(rows), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit != "D":
            role = role if edit == "K" else "assistant" if after == "u" else "user"
            after = role[0]
            out.append(f"{role}:{text}")
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


def test_reports_and_edits_of_odd_conversations(spark):
    pick = random.Random(3)
    texts = ["Yes.", "No!", "cut off", "", None, " \t\n", " ", "Why?\n ", "long " * 50_000]
    rows = []
    for conv in range(150):
        for turn in range(pick.randint(1, 9)):
            number = pick.choice([turn, turn, turn, 2 * turn, None])
            rows.append((conv, number, pick.choice(["system", "user", "assistant", "assistant", "user", "tool", "", None]), pick.choice(texts), "own column"))
    table = spark.createDataFrame(rows, TURNS)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(table).collect()}
    assert got == {c: report_of(list(g)) for c, g in itertools.groupby(rows, key=lambda r: r[0])}

    edited = sorted(repair_conversations(table).collect(), key=lambda r: (r.conv_id, r.position))
    for conv, group in itertools.groupby(edited, key=lambda r: r.conv_id):
        group = list(group)
        kept = [r for r in group if r.edit != "D"]
        assert "".join(r.edit for r in group) == got[conv][6] and SOUND.fullmatch("".join(r.role[0] for r in kept))
        assert hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in kept).encode()).hexdigest() == got[conv][7]


def test_empty_table(spark):
    empty = spark.createDataFrame([], TURNS)
    assert repair_report(empty).count() == repair_conversations(empty).count() == 0
