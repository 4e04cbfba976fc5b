"""Repair the structure of chat conversations with the fewest changes.

A sound conversation may open with a system message, and then user and assistant take turns, the assistant last.  Every
message is kept, deleted or given to the other role, and missing messages are inserted, at the least total cost.  The
cost still to come from each of four states (nothing yet, and after a system, user or assistant message) is found from
the last message back to the first (Viterbi's recursion); a forward pass then reads off the edits.

A conversation of any length is cut into chunks that are worked on at once.  Each chunk starts from a guess of the costs
at its end.  Only differences of costs matter, and these soon no longer depend on the guess: chunks whose guess proves
wrong run again, and stop where both runs differ by a constant.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnstar.operators.keys import dense_keys
from churnstar.session import reliable_checkpoint

DELETE, CHANGE, INSERT, TRUNCATED = 4, 3, 3, 3
CHUNK = 1 << 16
BLANKS = " \t\n\x0b\f\r"
FAULTS = [None, "blank", "duplicate", "truncated"]

# States: nothing yet, after a system, a user, an assistant message.  The state after a kept message, by its role's
# initial (other, s, u, a), and after a message whose role may be chosen.
KEEP = [(None, 1, 2, None), (None, None, 2, None), (None, None, None, 3), (None, None, 2, None)]
CHOOSE = [2, 2, 3, 2]
ROLES = [None, None, "user", "assistant"]
NEVER = 1 << 20
Costs = tuple[int, int, int, int]


def _best(costs: list[int]) -> Costs:
    """The least cost from each state if messages may be inserted first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[CHOOSE[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


END = _best([0, NEVER, NEVER, 0])


def _choices(code: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of what can become of a message; ``code`` is 4 * fault + initial."""
    fault, initial = divmod(code, 4)
    found = [("D", DELETE, state)]
    if fault in (0, 3):
        extra = TRUNCATED * (fault == 3)
        found.append(("R", CHANGE + extra, CHOOSE[state]))
        if KEEP[state][initial] is not None:
            found.append(("K", extra, KEEP[state][initial]))
    return found


@cache
def _before(code: int, after: Costs) -> Costs:
    """Costs from the message on, given those after it."""
    return _best([min(cost + after[to] for _, cost, to in _choices(code, state)) for state in range(4)])


@cache
def _relative(code: int, after: Costs) -> Costs:
    costs = _before(code, after)
    return tuple(c - min(costs) for c in costs)


@cache
def _edit(code: int, after: Costs, state: int) -> tuple[str, int]:
    """The cheapest edits up to and including the message, the first in the alphabet if several are, and the next state."""
    best, edits = _before(code, after), ""
    while True:
        insert = ("I", INSERT, CHOOSE[state])
        edit, state = min((e, to) for e, cost, to in [*_choices(code, state), insert]
                          if cost + (best if e == "I" else after)[to] == best[state])
        edits += edit
        if edit != "I":
            return edits, state


def _runs(conversations: list) -> list[tuple[int, int]]:
    """(start, end) of each conversation's messages."""
    ends, start = [], 0
    for _, same in groupby(conversations):
        ends.append((start, start := start + len(list(same))))
    return ends


def _look_back(part: pa.Table) -> pa.Table:
    """A chunk's costs at its start (``before``), given those after its last message (``after``).

    On a second run ``guess`` and ``before`` hold the last run's values, which stand from where both runs agree."""
    part = part.sort_by("place")
    codes, (after, guess, known) = part["code"].to_pylist(), (part[c][0].as_py() for c in ("after", "guess", "before"))
    runs, costs = _runs(part["conversation"].to_pylist()), tuple(after)
    old = tuple(guess) if guess else None
    start, end = runs[-1] if len(runs) == 1 else runs[0]
    if len(runs) > 1:
        costs, old = END, None
    for code in reversed(codes[start:end]):
        if costs == old:
            costs = tuple(known)
            break
        costs, old = _relative(code, costs), old and _relative(code, old)
    return pa.table({"chunk": part["chunk"][:1], "after": pa.array([after], pa.list_(pa.int32())),
                     "before": pa.array([costs], pa.list_(pa.int32()))})


def _trace(part: pa.Table, state: int) -> tuple[list[str], int]:
    """The edits of a chunk's messages from a state at its start, and the state at its end."""
    codes, edits = part["code"].to_pylist(), [""] * len(part)
    for start, end in _runs(part["conversation"].to_pylist()):
        ends_here = end < len(codes) or not part["goes_on"][0].as_py()
        costs = [END if ends_here else tuple(part["after"][0].as_py())]
        for code in reversed(codes[start + 1:end]):
            costs.append(_relative(code, costs[-1]))
        for i in range(start, end):
            edits[i], state = _edit(codes[i], costs.pop(), state)
        if ends_here:
            edits[end - 1] += {1: "II", 2: "I"}.get(state, "")
            state = 0
    return edits, state


def _ends(part: pa.Table) -> pa.Table:
    part = part.sort_by("place")
    return pa.table({"chunk": part["chunk"][:1], "ends": pa.array([[_trace(part, s)[1] for s in range(4)]], pa.list_(pa.int32()))})


def _edits(part: pa.Table) -> pa.Table:
    part = part.sort_by("place")
    edits = pa.array(_trace(part, part["state"][0].as_py())[0], pa.string())
    return part.select(["conversation", "turn", "role", "mark", "place", "code"]).append_column("edits", edits)


def _by_chunk(rows: DataFrame, run: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    return reliable_checkpoint(rows.groupBy("chunk").applyInArrow(run, schema))


def _find_edits(messages: DataFrame) -> DataFrame:
    """``messages`` (conversation, turn, role, mark, fault, initial) in order, with the edits of each.

    Edits are letters: Insert a message, then Keep, Delete or Re-role this one; after the last, Insert again.  Chunks hold
    a fixed number of messages, whatever conversations these belong to.
    """
    placed = dense_keys(messages, ["conversation", "turn", "role", "mark"], "place", start=0)
    first = placed.groupBy("conversation", "role", "mark").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != 1) & F.col("first").isNull(), 2).otherwise(F.col("fault"))
    rows = reliable_checkpoint(placed.join(first, "place", "left").select(
        "conversation", "turn", "role", "mark", "place", (fault * 4 + F.col("initial")).alias("code"),
        F.expr(f"place div {CHUNK}").alias("chunk")))

    # Chunks whose last conversation goes on in the next one.
    edges = rows.groupBy("chunk").agg(F.min_by(F.struct("conversation"), "place").alias("head"),
                                      F.max_by(F.struct("conversation"), "place").alias("tail"))
    following = edges.select((F.col("chunk") - 1).alias("chunk"), F.col("head").alias("next"))
    chunks = reliable_checkpoint(edges.join(following, "chunk", "left").select(
        "chunk", F.coalesce(F.col("tail").eqNullSafe(F.col("next")) & F.col("next").isNotNull(), F.lit(False)).alias("goes_on")))

    end, none = F.array(*[F.lit(c) for c in END]), F.lit(None).cast("array<int>")
    schema = "chunk long, after array<int>, before array<int>"
    costs = _by_chunk(rows.withColumns({"after": end, "guess": none, "before": none}), _look_back, schema)
    while True:
        later = costs.select((F.col("chunk") - 1).alias("chunk"), F.col("before").alias("real"))
        checked = chunks.where("goes_on").join(later, "chunk").join(costs, "chunk").where("real != after")
        wrong = reliable_checkpoint(checked.select("chunk", F.col("real").alias("after"), F.col("after").alias("guess"), "before"))
        if wrong.isEmpty():
            break
        again = _by_chunk(rows.join(wrong, "chunk"), _look_back, schema)
        costs = reliable_checkpoint(costs.join(again, "chunk", "left_anti").union(again))

    known = rows.join(chunks.join(costs.select("chunk", "after"), "chunk"), "chunk")
    ends = _by_chunk(known.join(chunks.where("goes_on").select("chunk"), "chunk", "left_semi"), _ends, "chunk long, ends array<int>")
    states = reliable_checkpoint(chunks.select("chunk", F.lit(0).alias("state")))
    while True:
        moved = states.join(ends, "chunk").select((F.col("chunk") + 1).alias("chunk"), F.expr("ends[state]").alias("real"))
        new = reliable_checkpoint(states.join(moved, "chunk", "left").select(
            "chunk", F.coalesce("real", F.lit(0)).alias("state"), (F.coalesce("real", F.lit(0)) != F.col("state")).alias("moved")))
        states = new.drop("moved")
        if new.where("moved").isEmpty():
            break
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    kept = ", ".join(f"`{c}` {types[c]}" for c in ("conversation", "turn", "role", "mark", "place", "code"))
    return known.join(states, "chunk").groupBy("chunk").applyInArrow(_edits, f"{kept}, edits string")


def _write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Messages with their edits, from rows in order that hold first the edits and then the texts of equal messages."""
    current, state, waiting = (), 0, deque()
    for batch in batches:
        rows = []
        for conversation, turn, role, text, code, edits in zip(*(
                batch[c].to_pylist() for c in ("conversation", "turn", "role", "text", "code", "edits")), strict=True):
            if edits is not None:
                if waiting and waiting[-1][:2] == [code, edits]:
                    waiting[-1][2] += 1
                else:
                    waiting.append([code, edits, 1])
                continue
            if (conversation,) != current:
                current, state = (conversation,), 0
            next_up = waiting[0]
            code, edits, next_up[2] = next_up[0], next_up[1], next_up[2] - 1
            if not next_up[2]:
                waiting.popleft()
            for edit in edits:
                if edit == "I":
                    state = CHOOSE[state]
                    rows.append((conversation, None, None, "", None, edit, ROLES[state]))
                    continue
                new = None
                if edit != "D":
                    state = CHOOSE[state] if edit == "R" else KEEP[state][code % 4]
                    new = ROLES[state] if edit == "R" else role
                rows.append((conversation, turn, role, text, FAULTS[code // 4], edit, new))
        if rows:
            types = [batch.schema.field(c).type for c in ("conversation", "turn", "role", "text")] + [pa.string()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                             names=["conversation", "turn", "role", "text", "fault", "edit", "new_role"])


def repair_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Every message with what became of it, and the inserted ones: ``conversation``, ``turn``, ``role``, ``text``,
    ``fault``, ``edit`` (K kept, D deleted, R given another role, I inserted) and ``new_role`` (null if deleted).

    Messages are taken by turn, nulls first, those of one turn by role and text.  The first fault counts:
    ``blank`` (null, empty or white space), ``duplicate`` (role and text as in an earlier message) or ``truncated`` (no
    full stop, question or exclamation mark at the end).  Blank and duplicate messages go; a truncated one that
    stays costs as much as an insertion.  A role counts by its first letter, and one other than s, u or a can't stay.  Of
    edits that cost the same the alphabetically first are taken.  A null conversation is one of its own.

    Rows come in order, each conversation whole in one partition, so that ``summarise`` can read them as a stream.  Texts
    are shuffled once and never held together.
    """
    trimmed = F.rtrim(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(BLANKS))
    fault = F.when(trimmed == "", 1).when(~F.substring(trimmed, -1, 1).isin(".", "?", "!"), 3).otherwise(0)
    initial = F.substring(F.col(f"`{role}`"), 1, 1)
    initial = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0)
    # Stands for the text: sorts like it (by its first 64 letters) and tells any two texts apart.
    mark = F.concat(F.substring(F.col(f"`{text}`"), 1, 64), F.lit("\0"), F.md5(F.col(f"`{text}`")))
    given = messages.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").alias("turn"),
                            F.col(f"`{role}`").alias("role"), mark.alias("mark"),
                            F.col(f"`{text}`").alias("text"), fault.alias("fault"), initial.alias("initial"))
    edits = _find_edits(given.drop("text")).withColumn("text", F.lit(None).cast("string"))
    texts = given.drop("fault", "initial").withColumns({
        "place": F.lit(None).cast("long"), "code": F.lit(None).cast("int"), "edits": F.lit(None).cast("string")})
    order = ["conversation", "turn", "role", "mark", F.col("place").asc_nulls_last()]
    both = edits.unionByName(texts).repartition("conversation").sortWithinPartitions(*order)
    types = {f.name: f.dataType.simpleString() for f in given.schema}
    return both.mapInArrow(_write_out, f"conversation {types['conversation']}, turn {types['turn']}, role string, text string, "
                                       "fault string, edit string, new_role string")


class _Summary:
    """What is known of a conversation after some of its messages."""

    def __init__(self, conversation):
        self.conversation, self.faults, self.audit, self.cost, self.illegal = conversation, Counter(), [], 0, 0
        self.first = self.last = self.role = None
        self.turns, self.digest, self.written = 0, sha256(), False

    def add(self, turn, role, text, fault, edit, new_role) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "D": DELETE, "R": CHANGE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if new_role is not None:
            self.digest.update(f"{chr(10) * self.written}{new_role}:{text}".encode())
            self.written = True
        if edit == "I":
            return
        self.faults[fault] += 1
        pair, self.role = self.role is not None and self.role + (role or "")[:1], (role or "")[:1]
        self.illegal += pair is not False and pair not in ("su", "ua", "au")
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *(self.faults[f] for f in FAULTS[1:]), self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest())


def summarise(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: ``gaps`` (turn numbers missing between the first and the last),
    messages ``blank``, ``duplicate`` and ``truncated``, ``illegal`` (neighbours whose roles can't follow each other), ``cost``,
    ``audit`` (all edits in order) and ``repaired_sha256`` (of the lines ``role:text`` that are left).

    A digest is read from first to last, so one task reads each conversation, message by message."""
    names = ["gaps", *FAULTS[1:], "illegal", "cost"]
    kind = repaired.schema["conversation"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[_Summary], kind: pa.DataType) -> pa.RecordBatch:
            types = [kind, *[pa.int64()] * len(names), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*(r.row() for r in rows), strict=True), types, strict=True)],
                names=["conversation", *names, "audit", "repaired_sha256"])

        current = None
        for batch in batches:
            done = []
            for conversation, *message in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or conversation != current.conversation:
                    done += [current] if current else []
                    current = _Summary(conversation)
                current.add(*message)
            if done:
                yield batch_of(done, batch.schema.field(0).type)
        if current:
            yield batch_of([current], batch.schema.field(0).type)

    return repaired.mapInArrow(run, f"conversation {kind}, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string")
