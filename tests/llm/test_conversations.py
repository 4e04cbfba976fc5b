"""Repaired conversations against a search of all edit sequences.  The messages are made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

from churnstar.llm import conversations


def fault(messages, i):
    role, text = messages[i]
    if not (text or "").strip(" \t\n\x0b\f\r"):
        return 1
    return 2 if messages[i] in messages[:i] else 3 if text.strip(" \t\n\x0b\f\r")[-1] not in ".!?" else 0


def cheapest(messages):
    """(cost, audit, lines): the least edit sequence by extending all sequences, cheapest first."""
    queue, done = [(0, "", "", 0, ())], set()
    while True:
        cost, audit, roles, read, lines = item = min(queue)
        queue.remove(item)
        state = "" if not roles else roles[-1]
        if (state, read) in done:
            continue
        done.add((state, read))
        if read == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, lines
        def push(extra, edit, role, text, step):
            new = roles + (role or "")[:1]
            if role is None or re.fullmatch("s?(ua)*u?", new):
                queue.append((cost + extra, audit + edit, new, read + step, lines if role is None else (*lines, f"{role}:{text}")))
        for role in ("user", "assistant"):
            push(3, "I", role, "", 0)
        if read < len(messages):
            (role, text), f = messages[read], fault(messages, read)
            push(4, "D", None, None, 1)
            if f in (0, 3):
                if role and role[0] in "sua":
                    push(3 * (f == 3), "K", role, text, 1)
                for new in ("user", "assistant"):
                    push(3 + 3 * (f == 3), "R", new, text, 1)


def expected(rows):
    talks = defaultdict(list)
    for conversation, turn, role, text in rows:
        talks[conversation].append((turn is not None, turn, role is not None, role, text is not None,
                                    (text or "").encode(), text))
    out = {}
    for conversation, talk in talks.items():
        talk.sort(key=lambda m: m[:6])
        messages = [(m[3], m[6]) for m in talk]
        faults = [fault(messages, i) for i in range(len(messages))]
        turns = {m[1] for m in talk if m[0]}
        pairs = [(a[0] or "")[:1] + (b[0] or "")[:1] for a, b in zip(messages, messages[1:])]
        cost, audit, lines = cheapest(messages)
        out[conversation] = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in (1, 2, 3)),
                             sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha256("\n".join(lines).encode()).hexdigest())
    return out


def test_edits_match_a_full_search(spark, monkeypatch):
    rng, rows = random.Random(6), []
    for conversation in [None, *range(150)]:
        for turn in range(rng.randint(1, 9)):
            rows.append((conversation, rng.choice([turn, turn, turn, turn + 2, None]),
                         rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                         rng.choice(["Yes.", "No", "Why? \n", " \t", "", None, f"Text {turn}!", f"\xa0{turn}.", "long. " * 3000])))
    rows += rows[:40] + [(7, 3, "user", "again.")] * 50
    want = expected(rows)
    df = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string").selectExpr("*", "1 AS place", "2 AS edit")
    for chunk in (5, 1 << 16):
        monkeypatch.setattr(conversations, "CHUNK", chunk)
        repaired = conversations.repair_conversations(df.repartition(3))
        got = {r["conversation"]: tuple(r)[1:] for r in conversations.summarise(repaired).collect()}
        assert got == want
    assert conversations.summarise(conversations.repair_conversations(df.limit(0))).count() == 0


def test_a_conversation_over_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "CHUNK", 16)
    rng = random.Random(2)
    rows = [(1, turn, ["user", "assistant"][turn % 2 if rng.random() < 0.9 else 0], f"Line {turn}" + "."[turn % 7 == 0:])
            for turn in range(400)]
    got = conversations.summarise(conversations.repair_conversations(
        spark.createDataFrame(rows, "conv_id int, turn long, role string, text string"))).collect()
    assert [tuple(r)[1:] for r in got] == list(expected(rows).values())
