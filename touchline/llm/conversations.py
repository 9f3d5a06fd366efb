"""Repair the structure of conversations by generalised LR parsing.

The turns that stay must alternate: an optional system turn, then user and
assistant in exchanges.  The parser reads the role initials of a conversation
over this grammar and repairs as it reads::

    conversation -> (nothing) | exchanges | s exchanges
    exchanges    -> exchange | exchanges exchange
    exchange     -> u a

For every turn each stack may keep it, give it another role or delete it, and
empty turns may be inserted anywhere.  Stacks share what lies below their tops, and
stacks with equal tops are merged into the one with the least cost, then the
least letters of its edits.  Stacks too dear to win are dropped, so the others soon
agree on the past: those edits are given out, and only the rest is held.

Conversations are read as a sorted stream, whatever their length; a task holds a
16-byte digest of every turn of the current one, to know repeated turns.

Defined results: turns are taken by number, missing numbers first, then by role
and text; a missing role or text is empty, and a turn without a role cannot stay as it is; a missing ``conv_id`` is a conversation
of its own; other columns are dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parser tables: states after a token, states after a reduced part, and reductions (length, part).
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (5, "u"): 2, (2, "a"): 6}
GOTO = {(0, "exchange"): 4, (0, "exchanges"): 3, (1, "exchange"): 4, (1, "exchanges"): 5, (3, "exchange"): 7, (5, "exchange"): 7}
REDUCE = {4: (1, "exchanges"), 6: (2, "exchange"), 7: (2, "exchanges")}
ACCEPT = (0, 3, 5)

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: A stack this much dearer than another cannot win: closing an open exchange and deleting a system turn costs as much.
HOPELESS = INSERT + DELETE
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\x0b\x0c\r"
#: Turns read between two looks at what all stacks agree on, and rows given out at once.
AGREE, ROWS = 64, 2048

EDITS = "conv_id long, turn long, place long, edit string, fault string, role_before string, role string, text string"


class Edit:
    """One edit, linked to the one before it."""

    __slots__ = ("before", "depth", "letter", "role", "row")

    def __init__(self, before: Edit | None, letter: str, role: str | None, row: dict[str, Any] | None):
        self.before, self.letter, self.role, self.row = before, letter, role, row
        self.depth = before.depth + 1 if before else 0


class Stack(NamedTuple):
    """The top of a stack, what lies below it, and how it came about."""

    state: int
    below: Stack | None
    cost: int
    edits: Edit


def _fork(a: Edit, b: Edit) -> tuple[Edit, str, str]:
    """The last common edit of two stacks and the letters of each since then."""
    one, other = [], []
    while a is not b:
        if a.depth >= b.depth:
            one.append(a.letter)
            a = a.before
        else:
            other.append(b.letter)
            b = b.before
    return a, "".join(reversed(one)), "".join(reversed(other))


def _better(new: Stack, old: Stack | None) -> bool:
    if old is None or new.cost != old.cost:
        return old is None or new.cost < old.cost
    _, letters, others = _fork(new.edits, old.edits)
    return letters < others


def _read(stack: Stack, token: str, cost: int, edits: Edit) -> Stack | None:
    """The stack after a token and the reductions that follow it."""
    state = SHIFT.get((stack.state, token))
    if state is None:
        return None
    top = Stack(state, stack, cost, edits)
    while top.state in REDUCE:
        length, part = REDUCE[top.state]
        base = top
        for _ in range(length):
            base = base.below
        top = Stack(GOTO[base.state, part], base, cost, edits)
    return top


def _merge(tops: dict[int, Stack], new: Stack | None) -> bool:
    if new is None or not _better(new, tops.get(new.state)):
        return False
    tops[new.state] = new
    return True


def _with_inserts(tops: dict[int, Stack]) -> dict[int, Stack]:
    waiting = list(tops.values())
    while waiting:
        stack = waiting.pop()
        for token, role in ROLES.items():
            new = _read(stack, token, stack.cost + INSERT, Edit(stack.edits, "I", role, None))
            if _merge(tops, new):
                waiting.append(new)
    return tops


def _after_turn(tops: dict[int, Stack], row: dict[str, Any]) -> dict[int, Stack]:
    after: dict[int, Stack] = {}
    for stack in _with_inserts(tops).values():
        _merge(after, stack._replace(cost=stack.cost + DELETE, edits=Edit(stack.edits, "D", None, row)))
        if row["fault"] not in ("blank", "duplicate"):
            cost = stack.cost + (TRUNCATED if row["fault"] == "truncated" else 0)
            _merge(after, _read(stack, row["role_before"][:1], cost, Edit(stack.edits, "K", row["role_before"], row)))
            for token, role in ROLES.items():
                _merge(after, _read(stack, token, cost + REROLE, Edit(stack.edits, "R", role, row)))
    least = min(stack.cost for stack in after.values())
    return {state: stack for state, stack in after.items() if stack.cost <= least + HOPELESS}


def _decided(last: Edit, first: Edit) -> list[Edit]:
    """The edits after ``first`` up to ``last``; the links to them are cut, so that they can be freed."""
    edits, edit = [], last
    while edit is not first:
        edits.append(edit)
        edit = edit.before
    return edits[::-1]


def repaired(turns: Iterator[dict[str, Any]]) -> Iterator[Edit]:
    """The cheapest edits that repair one conversation, in order."""
    start = Edit(None, "", None, None)
    tops = {0: Stack(0, None, 0, start)}
    for n, row in enumerate(turns, 1):
        tops = _after_turn(tops, row)
        if n % AGREE == 0:
            common = next(iter(tops.values())).edits
            for stack in tops.values():
                common = _fork(common, stack.edits)[0]
            yield from _decided(common, start)
            start, common.before = common, None
    ends: dict[int, Stack] = {}
    for stack in _with_inserts(tops).values():
        if stack.state in ACCEPT:
            _merge(ends, stack._replace(state=0))
    yield from _decided(ends[0].edits, start)


def _faults(turns: Iterator[dict[str, Any]]) -> Iterator[dict[str, Any]]:
    seen = set()
    for row in turns:
        said = row["text"].strip(SPACE)
        name = hashlib.blake2b(f"{len(row['role_before'])}:{row['role_before']}{row['text']}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        row["fault"] = "blank" if not said else "duplicate" if name in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add(name)
        yield row


def _conversations(rows: Iterator[dict[str, Any]]) -> Iterator[Iterator[dict[str, Any]]]:
    """Split a sorted stream where ``conv_id`` changes; each part must be read before the next."""
    row = next(rows, None)

    def same(name: int | None) -> Iterator[dict[str, Any]]:
        nonlocal row
        while row is not None and row["conv_id"] == name:
            yield row
            row = next(rows, None)

    while row is not None:
        yield same(row["conv_id"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield from batch.slice(at, ROWS).to_pylist()


def _batches(rows: Iterator[dict[str, Any]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[dict[str, Any]] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _arrow_schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every turn and every inserted one, in order, with its edit: K(eep), R(erole), D(elete) or I(nsert).

    ``place`` counts the edits of a conversation; ``role`` is missing for deleted
    turns, and ``fault`` tells blank, duplicate and truncated turns.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    columns = [F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role").alias("role_before"), text("text").alias("text")]
    stream = turns.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role_before", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[dict[str, Any]]:
            for conversation in _conversations(_rows(batches)):
                name = None

                def named() -> Iterator[dict[str, Any]]:
                    nonlocal name
                    for row in _faults(conversation):
                        name = row["conv_id"]
                        yield row

                for place, edit in enumerate(repaired(named())):
                    row = edit.row or {"conv_id": name, "text": ""}
                    yield row | {"place": place, "edit": edit.letter, "role": edit.role}

        yield from _batches(edits(), _arrow_schema(EDITS))

    return stream.mapInArrow(repair, EDITS)


SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def repair_summary(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and letters of its edits, and the hash of the repaired ``role:text`` lines.

    ``gaps`` counts the numbers missing between the first and the last turn, and
    ``illegal`` the neighbouring turns whose roles may not follow each other.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summaries() -> Iterator[dict[str, Any]]:
            for conversation in _conversations(_rows(batches)):
                total = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
                letters, lines, turn, role = [], hashlib.sha256(), None, None
                for row in conversation:
                    letters.append(row["edit"])
                    if row["edit"] != "I":
                        if row["turn"] is not None:
                            total["gaps"] += max(0, row["turn"] - turn - 1) if turn is not None else 0
                            turn = row["turn"]
                        initial = row["role_before"][:1]
                        total["illegal"] += role is not None and role + initial not in ("su", "ua", "au")
                        role = initial
                        if row["fault"]:
                            total[row["fault"]] += 1
                    total["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[row["edit"]]
                    total["cost"] += TRUNCATED if row["fault"] == "truncated" and row["edit"] != "D" else 0
                    if row["edit"] != "D":
                        lines.update(("\n" * total.get("lines", 0) + f"{row['role']}:{row['text']}").encode("utf-8", "surrogatepass"))
                        total["lines"] = 1
                yield total | {"conv_id": row["conv_id"], "audit": "".join(letters), "repaired_sha256": lines.hexdigest()}

        yield from _batches(summaries(), _arrow_schema(SUMMARY))

    # The edits of a conversation stay together and in order, so no task sorts them again.
    return repair_turns(turns).mapInArrow(summarise, SUMMARY)
