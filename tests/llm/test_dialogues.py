"""Repaired conversations against the cheapest of all edits, found row by row."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from faregrid.llm.dialogues import find_repairs, repaired_rows, summarize

TURNS = "conv_id long, turn long, role string, text string"
FORM = re.compile("s?(ua)+")
VISIBLE = r"[^\x20\x09-\x0D]"


def by_hand(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        last = (re.findall(VISIBLE, text) or [""])[-1]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def best(i, written, inserts=2):
        """Cheapest ``(cost, letters, roles)`` from row ``i`` on, if ``written`` was last."""
        options = [(0 if written in ("", "a") else 999_999, "", ())] if i == len(rows) else []
        follow = "a" if written == "u" else "u"
        name = {"a": "assistant", "u": "user"}[follow]

        def take(letter, cost, rest, *role):
            options.append((cost + rest[0], letter + rest[1], (*role, *rest[2])))

        if i < len(rows):
            role = rows[i][1]
            take("D", 3, best(i + 1, written))
            if faults[i] in (None, "truncated"):
                extra = int(faults[i] == "truncated")
                if role[:1] == follow or (role[:1] == "s" and written == ""):
                    take("K", extra, best(i + 1, role[:1]), (role, i))
                take("R", 2 + extra, best(i + 1, follow), (name, i))
        if inserts:
            take("I", 2, best(i, follow, inserts - 1), (name, None))
        return min(options, key=lambda o: o[:2])

    for i in range(len(rows), -1, -1):
        for written in ("", "s", "u", "a"):
            best(i, written)
    cost, audit, written = best(0, "")
    turns = [r[0] for r in rows if r[0] is not None]
    lines = [f"{role}:{'' if i is None else rows[i][2]}" for role, i in written]
    initials = "".join(role[:1] for role, _ in written)
    assert not initials or FORM.fullmatch(initials)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(), lines


def made_up(seed):
    """Made-up conversations with every fault, odd roles, ties, and one long conversation."""
    rng = random.Random(seed)
    rows = []
    for conv in range(40):
        for turn in range(rng.randint(1, 9) if conv else 160):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None])
            text = rng.choice(["Yes.", "No!", "Why? ", "cut", "", " \n", None]) if rng.random() < 0.4 else f"Text {rng.random()}."
            rows.append((conv or None, rng.choice([turn] * 12 + [turn + 1, None]), role, text))
            rows += rows[-1:] * (rng.random() < 0.1)
    # Rows that carry no hint of the right order keep a chunk's costs from settling.
    rows += [(99, turn, "tool", f"Text {turn}.") for turn in range(61)]
    return rows


@pytest.mark.parametrize("seed, chunks", [(1, 1), (2, 12)])
def test_repairs_are_the_cheapest(spark, seed, chunks):
    rows = made_up(seed)
    turns = spark.createDataFrame(rows, TURNS)
    repairs = find_repairs(turns, chunks).cache()
    groups = {}
    for conv, turn, role, text in rows:
        groups.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    want = {conv: by_hand(group) for conv, group in groups.items()}
    got = {r.conv_id: tuple(r)[1:] for r in summarize(repairs, turns).collect()}
    assert got == {conv: w[:-1] for conv, w in want.items()}
    lines = {}
    for r in repaired_rows(repairs).orderBy("row", "place").collect():
        lines.setdefault(r.conv, []).append(f"{r.role}:{r.text}")
    assert lines == {" " if conv is None else str(conv): w[-1] for conv, w in want.items() if w[-1]}


def test_conversations_without_rows_and_long_texts(spark):
    text = "word " * 400_000 + "end."
    turns = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", "Yes.")], TURNS)
    ids = spark.createDataFrame([(1,), (2,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in summarize(find_repairs(turns), ids).collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KK", hashlib.sha256(f"user:{text}\nassistant:Yes.".encode()).hexdigest())
    assert found[2] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert find_repairs(turns.limit(0)).count() == 0
