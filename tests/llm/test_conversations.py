"""Repaired conversations against a search through all edits in Python."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict

import pytest

from ticketlake.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, stretch int"


def faults(rows):
    """First fault of each message of one conversation in order."""
    seen, out = set(), []
    for _, _, role, text in rows:
        bare = text.strip("\x20\x09\x0a\x0b\x0c\x0d")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows, found):
    """Cost, initials and repaired lines, found by trying edits from the cheapest on."""
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, roles, lines = heapq.heappop(waiting)
        last = roles[-1:]
        if k == len(rows) and last in ("", "a"):
            return cost, audit, lines
        if (k, last) in done:
            continue
        done.add((k, last))
        allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in ("user", "assistant"):
            if role[0] in allowed:
                heapq.heappush(waiting, (cost + 3, audit + "I", k, roles + role[0], (*lines, f"{role}:")))
        if k == len(rows):
            continue
        _, _, own, text = rows[k]
        heapq.heappush(waiting, (cost + 4, audit + "D", k + 1, roles, lines))
        if found[k] in ("", "truncated"):
            more = 3 if found[k] else 0
            if own[:1] and own[:1] in allowed:
                heapq.heappush(waiting, (cost + more, audit + "K", k + 1, roles + own[0], (*lines, f"{own}:{text}")))
            for role in ("user", "assistant"):
                if role[0] in allowed:
                    heapq.heappush(waiting, (cost + 3 + more, audit + "R", k + 1, roles + role[0], (*lines, f"{role}:{text}")))


def brute(rows):
    groups = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        groups[conv].append((conv, turn, " " if role is None else role, " " if text is None else text))
    out = []
    for conv, messages in groups.items():
        messages.sort(key=lambda m: (m[1] is not None, m[1] or 0, m[2].encode(), m[3].encode()))
        found = faults(messages)
        turns = [m[1] for m in messages if m[1] is not None]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
        cost, audit, lines = cheapest(messages, found)
        out.append((conv, gaps, *(found.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return sorted(out, key=lambda row: (row[0] is not None, row[0] or 0))


# Made-up chat turns with every kind of fault; the last number clashes with a column of the result.
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", None, "", "User"]
TEXTS = ["Hello there.", "Yes!", "No", "", None, " \t\n", "What? ", "été.", "a.b", "Why?\x0b"]


def invented_rows(conversations, longest):
    state = 1
    for conv in range(conversations):
        for turn in range(conv % longest + 1):
            state = state * 48271 % 2147483647
            number = None if state % 23 == 0 else turn + (state % 29 == 0)
            row = (conv if conv else None, number, ROLES[state // 7 % 9 if state % 3 == 0 else turn % 2 + 1], TEXTS[state // 64 % 10 if state % 2 else turn % 2], 5)
            yield from [row] * (1 + (state % 17 == 0))


def told(spark, rows, stretch_messages=C.STRETCH_MESSAGES):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(row) for row in C.conversation_reports(C.repair_conversations(frame, stretch_messages)).collect()]
    return sorted(got, key=lambda row: (row[0] is not None, row[0] or 0))


def test_repairs_equal_a_full_search(spark):
    rows = list(invented_rows(300, 12))
    assert told(spark, rows) == brute(rows)


@pytest.mark.parametrize("stretch_messages", [1, 7])
def test_long_conversations_over_several_stretches(spark, stretch_messages):
    rows = [(1 if row[0] is None or row[0] % 3 else row[0], *row[1:]) for row in invented_rows(60, 20)]
    rows = [(conv, None if turn is None else turn + 40 * (k // 40), *rest) for k, (conv, turn, *rest) in enumerate(rows)]
    assert told(spark, rows, stretch_messages) == brute(rows)


@pytest.mark.parametrize("size", [0, 1, 2, 5, 33])
def test_states_equal_those_of_one_pass(size):
    codes = [(k * k + 3 * k) % len(C.STEPS) for k in range(size)]
    steps = [C.STEPS[code] for code in codes]
    states = C.states_between(steps, C.START, C.CLOSING_COSTS)
    costs, _ = C.forward(steps, C.START)
    last = states[-1] if states else C.START
    assert costs[last] + C.CLOSING_COSTS[last] == min(a + b for a, b in zip(costs, C.CLOSING_COSTS))


def test_repaired_messages_alternate(spark):
    rows = list(invented_rows(80, 9))
    for row in C.repair_conversations(spark.createDataFrame(rows, SCHEMA)).where("whole").collect():
        assert re.fullmatch("(s?(ua)+)?", "".join(message.role[0] for message in row.messages))


def test_no_conversations(spark):
    assert told(spark, []) == []
