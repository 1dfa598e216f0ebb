"""Cheapest repairs against an exhaustive search over all edit sequences."""

import hashlib
import random
import re
from itertools import product

import pytest

from voltscope.llm import conversation_repair as cr

SOUND = re.compile("(s?(ua)+)?")


def exhaustive(rows: list[str]) -> tuple[int, str]:
    """Least cost and first letters over every choice of edits with up to two insertions in each gap."""
    best = None
    choices = []
    gap = [(0, "", "")] + [(5 * len(r), "I" * len(r), r) for r in ("u", "a", "ua", "au")]
    for row in rows:
        choices += [gap, list(cr.edits_of(row))]
    for picked in product(*choices, gap):
        if SOUND.fullmatch("".join(role for _, _, role in picked)):
            found = sum(cost for cost, _, _ in picked), "".join(letters for _, letters, _ in picked)
            best = found if best is None else min(best, found)
    return best


@pytest.mark.parametrize("cut", [None, 1, 2])
def test_repairs_are_the_cheapest_and_first(cut):
    draw = random.Random(5)
    for _ in range(150):
        rows = [draw.choice("suatU ") + draw.choice("   bdt") for _ in range(draw.randrange(1, 4))]
        at = min(cut or len(rows), len(rows))
        tail, after = cr.lightest_repairs(rows[at:], ()) if rows[at:] else ([], ())
        head, costs = cr.lightest_repairs(rows[:at], after)
        state, letters = cr.START, ""
        for row, plan in zip(rows, head + tail, strict=True):
            for letter in plan[state]:
                letters += letter
                if letter != "D":
                    state = cr.STEPS[state][row[0] if letter == "K" else next(r for r in cr.STEPS[state] if r in cr.ROLES)]
        assert (costs[cr.START], letters) == exhaustive(rows)


def naive(rows: list[tuple]) -> tuple:
    """The whole report of one conversation, by the exhaustive search."""
    rows = sorted([(turn is not None, turn or 0, " " if role is None else role, " " if text is None else text) for turn, role, text in rows])
    seen, codes, faults = set(), [], []
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        fault = "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else " "
        seen.add((role, text))
        faults.append(fault)
        codes.append((role[:1] or " ") + fault)
    cost, audit = exhaustive(codes)
    initials = [role[:1] for _, _, role, _ in rows]
    turns = [turn for known, turn, _, _ in rows if known]
    said, left = [], list(rows)
    for letter in audit:
        before = said[-1].partition(":")[0][:1] if said else ""
        due = "assistant" if before == "u" else "user"
        if letter == "I":
            said.append(f"{due}:")
            continue
        _, _, role, text = left.pop(0)
        if letter != "D":
            said.append(f"{role if letter == 'K' else due}:{text}")
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[faults.count(f) for f in "bdt"],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest(),
    )


def test_report_equals_the_exhaustive_one(spark):
    # Made-up turns: nulls, blanks, repeats, shared turn numbers, odd roles.
    draw = random.Random(6)
    texts, roles = ["Yes.", "No!", "cut off", "", " \n", None, "Really? \t", "é。"], ["user", "assistant", "system", "tool", "", None]
    rows = [(conv, draw.choice([None, 0, 1, 2, 5]), draw.choice(roles[: draw.choice([2, 6])]), draw.choice(texts), "x", 1) for conv in [*range(60), None] for _ in range(draw.randrange(1, 5))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, place int")
    every = table.select("conv_id").union(spark.createDataFrame([(99,)], "conv_id long"))
    found = {row[0]: tuple(row[1:]) for row in cr.repair_report(table, every).collect()}
    assert found.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {conv: naive([row[1:4] for row in rows if row[0] == conv]) for conv in {row[0] for row in rows}}
    assert cr.repair_report(table.limit(0), table.limit(0)).count() == 0


def test_long_conversations_are_repaired_in_pieces(spark):
    # One made-up conversation longer than a batch; every seventh turn is missing.
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(3000) if i % 7]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = cr.repair_report(table, table).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "101")
    try:
        assert cr.repair_report(table, table).collect() == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
