"""Conversation repair against a search over all states by cost."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tripwright.llm import conversations


def brute(rows):
    """The report of one conversation, its edits found by taking the cheapest (cost, edits) first."""
    seen, codes, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        codes.append(fault)
        if fault:
            faults[fault] += 1
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, roles, lines = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch(r"(s?(ua)+)?", roles):
            break
        if (i, roles[-1:], len(roles) > 0) in done:
            continue
        done.add((i, roles[-1:], len(roles) > 0))
        fits = lambda role: re.fullmatch(r"s|s?(ua)*u?", roles + role[:1]) and role
        moves = [("I", 2, 0, r, "") for r in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, roles, lines))
            if codes[i] not in ("blank", "duplicate"):
                extra = codes[i] == "truncated"
                moves += [("K", extra, 1, role, text), *(("R", 2 + extra, 1, r, text) for r in ("user", "assistant"))]
        for edit, more, step, role, text in moves:
            if fits(role):
                heapq.heappush(heap, (cost + more, edits + edit, i + step, roles + role[0], (*lines, f"{role}:{text}")))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *faults.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(n, longest, seed):
    """Made-up conversations with wrong speakers, blanks, repeats and cut sentences."""
    rnd = random.Random(seed)
    for conv in range(n):
        rows, turn = [], 0
        for _ in range(rnd.randint(1, longest)):
            turn += rnd.choice([0, 1, 1, 1, 3])
            role = rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            rows.append((conv, rnd.choice([turn] * 20 + [None]), role, rnd.choice(["", " \n", None, "Yes.", "No", f"So {turn}! ", f"é {turn}", f"{turn}?"])))
        yield rows


@pytest.mark.parametrize("run", [32, 3])
def test_reports_are_those_of_the_cheapest_edits(spark, monkeypatch, run):
    monkeypatch.setattr(conversations, "RUN", run)
    found = [*made_up(150, 9, run), *([(1000 + r[0], *r[1:]) for r in rows] for rows in made_up(6, 90, run))]
    rows = [r for conv in found for r in conv]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(-1,), (None,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conversations.conversation_reports(df, ids).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    expected = {-1: empty, None: empty}
    for own in found:
        full = [(t, " " if role is None else role, " " if text is None else text) for _, t, role, text in own]
        expected[own[0][0]] = brute(sorted(full, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])))
    assert got == expected


def test_edits_of_a_conversation_are_given_in_order(spark):
    # A made-up chat that begins twice and ends without an answer.
    chat = [(7, 0, "user", "Hi."), (7, 1, "user", "Hi."), (7, 2, "assistant", "Hello"), (7, 5, "user", "Why?")]
    df = spark.createDataFrame(chat, "conv_id long, turn long, role string, text string").withColumn("edit", conversations.F.lit(0))
    got = [tuple(r)[1:] for r in conversations.repair_conversations(df).collect()]
    assert got == [
        ("K", 0, None, "user", "user", "Hi."),
        ("D", 1, "duplicate", "user", None, None),
        ("K", 2, "truncated", "assistant", "assistant", "Hello"),
        ("K", 5, None, "user", "user", "Why?"),
        ("I", None, None, None, "assistant", ""),
    ]


def test_an_empty_table_has_no_reports(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.conversation_reports(df, df).count() == 0
