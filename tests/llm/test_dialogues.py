"""Repaired conversations against a search through all edits.  All chats are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from lakecurate.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string, place string"
FORM = re.compile("(s?(ua)+)?")
INSERTS = ["", "u", "a", "ua", "au"]
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        kept = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not kept else "duplicate" if (role, text) in seen else None if kept[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, audit, repaired text) by trying every edit of every row."""
    best = None
    for edits in product(*(["D"] if f in ("blank", "duplicate") else ["K", "Ru", "Ra", "D"] for f in faults(rows))):
        for gaps in product(INSERTS, repeat=len(rows) + 1):
            audit, form, said, cost = "I" * len(gaps[0]), gaps[0], [(NAMES[x], "") for x in gaps[0]], 2 * len(gaps[0])
            for (_, role, text), fault, edit, gap in zip(rows, faults(rows), edits, gaps[1:]):
                audit += edit[0] + "I" * len(gap)
                cost += {"K": 0, "R": 2, "D": 3}[edit[0]] + (fault == "truncated" and edit != "D") + 2 * len(gap)
                if edit != "D":
                    said.append((role if edit == "K" else NAMES[edit[1]], text))
                form += {"K": role[:1] or "?", "R": edit[-1], "D": ""}[edit[0]] + gap
                said += [(NAMES[x], "") for x in gap]
            if FORM.fullmatch(form) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(f"{r}:{t}" for r, t in said)
    return best


def report(spark, rows):
    # A column named like one of the results must not matter.
    turns = dialogues.repaired_turns(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3))
    return {r["conv_id"]: r for r in dialogues.repair_report(turns).collect()}


def test_repairs_equal_a_search_through_all_edits(spark):
    rng = random.Random(4)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "Why", "", " \t", " ", "Well? ", "é"]
    chats = {i: sorted((rng.randint(0, 6), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 3))) for i in range(90)}
    chats[90] = [(0, "system", "Be kind.")]
    got = report(spark, [(i, *row) for i, rows in chats.items() for row in rows])
    assert got.keys() == chats.keys()
    for i, rows in chats.items():
        cost, audit, repaired = cheapest(rows)
        numbers, found = {t for t, _, _ in rows}, faults(rows)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
        assert (got[i]["cost"], got[i]["audit"]) == (cost, audit), rows
        assert got[i]["repaired_sha256"] == hashlib.sha256(repaired.encode()).hexdigest()
        assert got[i]["gaps"] == max(numbers) - min(numbers) + 1 - len(numbers)
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[i]["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_odd_rows(spark):
    rows = [(None, None, "user", "Hi."), (None, None, "user", "Hi."), (None, 4, None, None), (7, None, None, "Hm."), (7, 1, "user", None)]
    got = report(spark, rows)
    assert (got[None]["duplicate"], got[None]["blank"], got[None]["audit"], got[None]["gaps"]) == (1, 1, "KDDI", 0)
    assert (got[7]["blank"], got[7]["illegal"], got[7]["audit"]) == (1, 1, "DD")
    assert report(spark, []) == {}


def test_long_conversation_over_many_batches(spark):
    rows = [(1, 2 * i, "user" if i % 3 else "assistant", f"Message {i % 5000}.") for i in range(12_000)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    try:
        got = report(spark, rows)[1]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    seen, repeats = set(), 0
    for _, _, role, text in rows:
        repeats += (role, text) in seen
        seen.add((role, text))
    assert (got["duplicate"], got["gaps"]) == (repeats, 11_999)
    assert got["audit"].count("D") >= repeats and len(got["audit"]) == 12_000 + got["audit"].count("I")


@pytest.mark.parametrize("held", [1, 1 << 20])
def test_a_spooled_conversation_gives_the_same_rows(held):
    rng = random.Random(1)
    rows = [(i, rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", "no", ""]), False) for i in range(500)]
    whole, parts = dialogues.Repair(), dialogues.Repair(held)
    whole.add(rows)
    for at in range(0, 500, 7):
        parts.add(rows[at : at + 7])
    found = list(parts.turns())
    assert found == list(whole.turns())
    assert FORM.fullmatch("".join(role[0] for *_, role, _ in found if role))
