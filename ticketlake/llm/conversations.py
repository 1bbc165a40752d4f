"""Repair of damaged conversations by the cheapest edits.

A repaired conversation has an optional system message, then pairs of a user's
and an assistant's message.  Edits keep, rerole, delete or insert messages, and
each has a price.  While a conversation is read, one of four states tells what
has come so far: nothing, a system message, a user's or an assistant's.

The edits are found by divide and conquer, in memory that doesn't grow with the
number of possible edits: cost vectors over the four states, one from the front
and one from the back, meet in the middle; the cheapest state there splits the
conversation, and both halves are solved in the same way.

Long conversations are spread over tasks.  Messages are range-partitioned in
conversation order and cut into stretches.  A conversation within one stretch is
repaired at once.  Any other stretch is first summed up as a table of costs from
each state to each; the same search over these tables gives the states between
the stretches, and then each stretch is repaired on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketlake.llm.texts import bound_batches
from ticketlake.sources.tables import stored

STRETCH_MESSAGES = 1024
STRETCH_CHARACTERS = 1 << 20

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the message that fits next
ROLES = {USER: "user", ASSISTANT: "assistant"}

ALLOWED_NEIGHBOURS = ("su", "ua", "au")

BLANK = r"\A[\x20\x09-\x0D]*\z"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"

# Edits from one state to another: their cost and their initials (Keep, Rerole, Delete, Insert).
Edits = tuple[int, str]
IMPOSSIBLE = (1 << 60, "~")


class Step(NamedTuple):
    """What a message or a stretch of messages costs from each state to each.

    ``order[s][t]`` ranks the cheapest edits from ``s`` to the different ``t``
    by their initials, for choosing among equal costs.
    """

    cost: tuple[tuple[int, ...], ...]
    order: tuple[tuple[int, ...], ...]


def message_edits(initial: str, fault: str) -> list[list[Edits]]:
    """The cheapest edits of one message from each state to each, insertions before it included."""
    more = TRUNCATED_COST if fault == "truncated" else 0
    table = [[IMPOSSIBLE] * 4 for _ in STATES]
    for start in STATES:
        for inserted in range(2):
            state = FOLLOWS[start] if inserted else start
            paid, told = INSERT_COST * inserted, "I" * inserted
            ways = [(state, DELETE_COST, "D")]
            if fault in ("", "truncated"):
                ways.append((FOLLOWS[state], REROLE_COST + more, "R"))
                own = INITIALS.get(initial)
                if own == FOLLOWS[state] or (own == SYSTEM and state == START):
                    ways.append((own, more, "K"))
            for end, cost, letter in ways:
                table[start][end] = min(table[start][end], (paid + cost, told + letter))
    return table


FAULTS = ("", "blank", "duplicate", "truncated")
# Messages differ only in the initial of their role and in their fault: a code for each combination.
EDITS = [message_edits(initial, fault) for initial in ("", *INITIALS) for fault in FAULTS]


def as_step(table: list[list[Edits]]) -> Step:
    ranks = [[sorted(told for _, told in row).index(told) for _, told in row] for row in table]
    return Step(tuple(tuple(cost for cost, _ in row) for row in table), tuple(map(tuple, ranks)))


STEPS = [as_step(table) for table in EDITS]

# What is left to insert at the end of a conversation, by state.
CLOSING = ["", "II", "I", ""]
NEVER = IMPOSSIBLE[0]


def forward(steps: Sequence[Step], start: int) -> tuple[list[int], list[int]]:
    """Least cost to reach each state, and the rank of the edits that do by their initials.

    Edits that lead to different states differ before either ends, so their
    rank stays valid whatever follows.
    """
    costs, ranks = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for cost, order in steps:
        best = [min((costs[s] + cost[s][t], ranks[s], order[s][t]) for s in STATES) for t in STATES]
        places = sorted(STATES, key=lambda t: best[t][1:])
        costs, ranks = [min(x[0], NEVER) for x in best], [places.index(t) for t in STATES]
    return costs, ranks


def backward(steps: Sequence[Step], ends: Sequence[int]) -> list[int]:
    """Least cost from each state to the end, where ``ends`` are the costs of ending in each."""
    costs = list(ends)
    for cost, _ in reversed(steps):
        costs = [min(NEVER, *(cost[s][t] + costs[t] for t in STATES)) for s in STATES]
    return costs


def states_between(steps: Sequence[Step], start: int, ends: Sequence[int]) -> list[int]:
    """The state after each step on the cheapest way; of equal ones, the first by its initials."""
    found = [start] * (len(steps) + 1)
    waiting = [(0, len(steps), ends)]
    while waiting:
        low, high, ends = waiting.pop()
        if low == high:
            continue
        middle = (low + high + 1) // 2
        costs, ranks = forward(steps[low:middle], found[low])
        rest = backward(steps[middle:high], ends)
        crossing = min(STATES, key=lambda s: (costs[s] + rest[s], ranks[s]))
        found[middle] = crossing
        # The right half starts where the left one ends, so its start is known before it is solved.
        waiting.append((middle, high, ends))
        if middle - low > 1:
            waiting.append((low, middle, only(crossing)))
    return found[1:]


def only(state: int) -> list[int]:
    """End costs that allow one state."""
    return [0 if s == state else NEVER for s in STATES]


CLOSING_COSTS = [INSERT_COST * len(told) for told in CLOSING]


def summary(codes: Sequence[int]) -> Step:
    """A stretch of messages as one step."""
    rows = [forward([STEPS[code] for code in codes], start) for start in STATES]
    return Step(tuple(tuple(costs) for costs, _ in rows), tuple(tuple(ranks) for _, ranks in rows))


def repair_stretch(codes: bytes, messages: Sequence[dict], start: int, end: int | None) -> dict:
    """Cheapest edits of a stretch between two states; without ``end``, it closes the conversation."""
    states = states_between([STEPS[code] for code in codes], start, CLOSING_COSTS if end is None else only(end))
    cost, audit, repaired, state = 0, [], [], start

    def add(letter: str, message: dict) -> None:
        nonlocal state
        audit.append(letter)
        if letter == "K":
            state = INITIALS[message["role"][0]]
            repaired.append(message)
        elif letter != "D":
            state = FOLLOWS[state]
            repaired.append({"role": ROLES[state], "text": message["text"] if letter == "R" else ""})

    for code, message, after in zip(codes, messages, states, strict=True):
        price, letters = EDITS[code][state][after]
        cost += price
        for letter in letters:
            add(letter, message)
    if end is None:
        cost += CLOSING_COSTS[state]
        for letter in CLOSING[state]:
            add(letter, {})
    return {"cost": cost, "audit": "".join(audit), "messages": repaired}


# --- From messages to stretches --------------------------------------------


def with_faults(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and the number of each message's first ``fault``.

    NULL roles and texts read as one space.  Copies within one turn aren't told
    apart yet: they follow each other once messages are in order.
    """
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    rows = rows.withColumn("same", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeated = rows.groupBy(F.col("conv_id").alias("conversation"), F.col("same").alias("message")).agg(F.min(turn).alias("first"), F.max(turn).alias("last"))
    repeated = repeated.where("first != last").select("conversation", "message", "first")
    told = rows.join(repeated, rows["conv_id"].eqNullSafe(repeated["conversation"]) & (rows["same"] == repeated["message"]), "left")
    fault = (
        F.when(F.col("text").rlike(BLANK), FAULTS.index("blank"))
        .when(F.col("first") != turn, FAULTS.index("duplicate"))
        .when(~F.col("text").rlike(FINISHED), FAULTS.index("truncated"))
        .otherwise(0)
    )
    return told.select("conv_id", "turn", "role", "text", fault.alias("fault"))


REPAIRED = "conv_id {id}, whole boolean, turns long, first_turn long, last_turn long, first_role string, last_role string, blank long, duplicate long, truncated long, illegal long, cost long, audit string, messages array<struct<role:string,text:string>>"
OPEN = ", codes binary, step array<long>"


class Stretch:
    """Consecutive messages of one conversation within a task."""

    def __init__(self, conversation: int | None, opens: bool) -> None:
        self.conversation, self.opens = conversation, opens
        self.codes, self.messages, self.turns = bytearray(), [], []
        self.size = 0

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        self.codes.append((1 + "sua".index(role[0]) if role[:1] in INITIALS else 0) * len(FAULTS) + fault)
        self.messages.append({"role": role, "text": text})
        self.turns.append(turn)
        self.size += len(text)

    def full(self, most: int) -> bool:
        return len(self.codes) >= most or self.size >= STRETCH_CHARACTERS

    def row(self, closes: bool) -> dict:
        """The stretch repaired, if it is the whole conversation; else with what its repair takes."""
        initials = [message["role"][:1] for message in self.messages]
        faults = [FAULTS[code % len(FAULTS)] for code in self.codes]
        turns = [turn for turn in self.turns if turn is not None]
        out = {name: faults.count(name) for name in FAULTS[1:]}
        out |= {"conv_id": self.conversation, "whole": self.opens and closes, "turns": len(set(turns)), "first_turn": min(turns, default=None), "last_turn": max(turns, default=None)}
        out |= {"first_role": initials[0], "last_role": initials[-1], "illegal": sum(a + b not in ALLOWED_NEIGHBOURS for a, b in zip(initials, initials[1:]))}
        if out["whole"]:
            return out | repair_stretch(bytes(self.codes), self.messages, START, None)
        return out | {"messages": self.messages, "codes": bytes(self.codes), "step": [x for table in summary(self.codes) for row in table for x in row]}


def cut_into_stretches(messages: DataFrame, most: int) -> DataFrame:
    """Messages in order as stretches of conversations, numbered in order; whole conversations are repaired already."""
    first_keys = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role")]
    ordered = with_faults(messages).repartitionByRange(*first_keys, F.left("text", F.lit(64))).sortWithinPartitions(*first_keys, "text")
    kind = REPAIRED.format(id=messages.schema["conv_id"].dataType.simpleString()) + OPEN
    schema = to_arrow_schema(StructType.fromDDL(kind))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before, border = None, None, True
        for batch in batches:
            done = []
            for conversation, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if now is None or conversation != now.conversation:
                    if now is not None:
                        done.append(now.row(closes=True))
                        border = False
                    now, before = Stretch(conversation, opens=not border), None
                elif now.full(most):
                    done.append(now.row(closes=False))
                    now = Stretch(conversation, opens=False)
                copy = (turn, role, text) == before and fault != FAULTS.index("blank")
                now.add(turn, role, text, FAULTS.index("duplicate") if copy else fault)
                before = (turn, role, text)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if now is not None:
            yield pa.RecordBatch.from_pylist([now.row(closes=False)], schema)

    return ordered.mapInArrow(cut, kind).withColumn("stretch", F.monotonically_increasing_id())


# --- Conversations of several stretches ------------------------------------


def as_steps(numbers: Sequence[Sequence[int]]) -> list[Step]:
    tables = [[tuple(row[k : k + 4]) for k in range(0, 32, 4)] for row in numbers]
    return [Step(tuple(table[:4]), tuple(table[4:])) for table in tables]


def states_of_stretches(steps: pa.Table) -> pa.Table:
    """The states before and after each stretch of one conversation; the last has no state after it."""
    steps = steps.sort_by("stretch")
    states = states_between(as_steps(steps.column("step").to_pylist()), START, CLOSING_COSTS)
    return pa.table({"stretch": steps.column("stretch"), "start": pa.array([START, *states[:-1]], pa.int64()), "end": pa.array([*states[:-1], None], pa.int64())})


def repair_open_stretches(stretches: DataFrame) -> DataFrame:
    """Repair stretches of conversations that several tasks or stretches share."""
    states = stretches.select("conv_id", "stretch", "step").groupBy("conv_id").applyInArrow(states_of_stretches, "stretch long, start long, end long")
    columns = [name for name in stretches.columns if name not in ("codes", "step")]
    kind = stretches.select(columns).schema
    schema = to_arrow_schema(kind)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                done = row | repair_stretch(row["codes"], row["messages"], row["start"], row["end"])
                yield pa.RecordBatch.from_pylist([{name: done[name] for name in columns}], schema)

    return stretches.join(states, "stretch").select(*columns, "codes", "start", "end").mapInArrow(repair, kind)


def repair_conversations(messages: DataFrame, stretch_messages: int = STRETCH_MESSAGES) -> DataFrame:
    """Conversations repaired by the cheapest edits, as rows of consecutive messages.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out.  Messages are taken by turn, those without one first, and by
    role and text within a turn.  Most conversations are one row; long ones have
    several of up to ``stretch_messages``, in order of ``stretch``.  ``messages`` holds the repaired messages
    and ``audit`` the initials of the edits: K(eep), R(erole), D(elete),
    I(nsert).  The other columns count faults and describe the stretch's ends.

    NULL roles and texts read as one space.  Blank messages and repetitions are
    always deleted; messages that break off cost more unless they are deleted.
    Rows without a ``conv_id`` are one conversation.  An empty table gives none.
    """
    bound_batches(messages.sparkSession)
    stretches = stored(cut_into_stretches(messages, stretch_messages), "stretches")
    return stretches.where("whole").drop("codes", "step").unionByName(repair_open_stretches(stretches.where("NOT whole")))


# --- One row per conversation ----------------------------------------------

REPORT = "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Report:
    """Sums and digest of one conversation, taken stretch by stretch."""

    def __init__(self, conversation: int | None) -> None:
        self.sums = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.conversation, self.audit, self.digest, self.begun = conversation, [], hashlib.sha256(), False
        self.turns, self.first, self.last, self.role = 0, None, None, None

    def add(self, row: dict) -> None:
        for name in self.sums:
            self.sums[name] += row[name]
        if self.role is not None:
            self.sums["illegal"] += self.role + row["first_role"] not in ALLOWED_NEIGHBOURS
        self.role = row["last_role"]
        if row["turns"]:
            self.turns += row["turns"] - (self.last == row["first_turn"])
            self.first = row["first_turn"] if self.first is None else self.first
            self.last = row["last_turn"]
        self.audit.append(row["audit"])
        for message in row["messages"]:
            self.digest.update(f"{chr(10) * self.begun}{message['role']}:{message['text']}".encode())
            self.begun = True

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conversation, "gaps": gaps, **self.sums, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and initials of its edits and a digest of its repaired messages.

    The digest is the SHA-256 of ``role:text`` lines.  It can only be taken in
    order, so the stretches of a long conversation pass through one task, one at
    a time.
    """
    kind = REPORT.format(id=repaired.schema["conv_id"].dataType.simpleString())
    schema = to_arrow_schema(StructType.fromDDL(kind))

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                if now is None or row["conv_id"] != now.conversation:
                    if now is not None:
                        done.append(now.row())
                    now = Report(row["conv_id"])
                now.add(row)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if now is not None:
            yield pa.RecordBatch.from_pylist([now.row()], schema)

    long = repaired.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "stretch")
    return repaired.where("whole").mapInArrow(tell, kind).unionByName(long.mapInArrow(tell, kind))
