"""Repair of conversations whose turns break the order of roles.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  A generalised LR parser reads the roles of the
turns and may delete a turn, give it another role or insert an empty one, each
at a price.  All ways to go on are followed at once: their stacks share what
lies below, and of equal stacks only the cheapest remains.  Turns leave the
parser as soon as all remaining ways agree on them, so long conversations
stream through a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# LR tables over the initials of roles for
#   Dialogue -> nothing | Opening Pairs     Opening -> nothing | s     Pairs -> u a | Pairs u a
SHIFT = {(0, "s"): 5, (1, "u"): 2, (2, "a"): 6, (3, "u"): 4, (4, "a"): 7}
# States that complete a rule: its length and name.
REDUCE = {5: (1, "Opening"), 6: (2, "Pairs"), 7: (3, "Pairs")}
GOTO = {(0, "Opening"): 1, (1, "Pairs"): 3}
ACCEPTED = {0, 3}
START = (0, None)

ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# Whatever may follow one repair may follow any other after two insertions and a deletion.
SLACK = 2 * INSERT + DELETE
LEGAL = {"su", "ua", "au"}
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Turns waiting for agreement before it is looked for.
WAITING = 512


def read_role(stack: tuple, initial: str) -> tuple | None:
    """The stack after a role, or None where the grammar doesn't allow it."""
    if stack == START and initial == "u":  # an empty opening
        stack = (GOTO[0, "Opening"], stack)
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        length, name = REDUCE[state]
        for _ in range(length):
            stack = stack[1]
        stack = (GOTO[stack[0], name], stack)
    return stack


class Repair:
    """The cheapest repairs of the turns read so far, one for each stack.

    Of equally cheap repairs the one whose edits come first in the alphabet
    stays; ``rank`` holds that order among the remaining ones.  A repair is a
    chain of ``[step before, inserted roles, edit, role]``.
    """

    def __init__(self):
        self.ways = {START: (0, 0, None)}

    def _with_insertions(self) -> dict:
        grown = {stack: (cost, rank, "", step) for stack, (cost, rank, step) in self.ways.items()}
        open_stacks = list(grown)
        while open_stacks:
            stack = open_stacks.pop()
            cost, rank, inserted, step = grown[stack]
            for initial in ROLES:
                to = read_role(stack, initial)
                if to and (to not in grown or (cost + INSERT, rank) < grown[to][:2]):
                    grown[to] = cost + INSERT, rank, inserted + initial, step
                    open_stacks.append(to)
        return grown

    def read(self, role: str, must_go: bool, truncated: bool) -> None:
        """Follow all repairs over one more turn."""
        found = {}
        for stack, (cost, rank, inserted, step) in self._with_insertions().items():
            edits = [("D", DELETE, stack, role)]
            if not must_go:
                kept = TRUNCATED * truncated
                edits.append(("K", kept, read_role(stack, role[:1]), role))
                edits += [("R", kept + REROLE, read_role(stack, i), r) for i, r in ROLES.items() if r != role]
            for edit, price, to, new_role in edits:
                order = cost + price, rank, "I" * len(inserted) + edit
                if to and (to not in found or order < found[to][0]):
                    found[to] = order, [step, inserted, edit, new_role]
        limit = min(order[0] for order, _ in found.values()) + SLACK
        found = {stack: way for stack, way in found.items() if way[0][0] <= limit}
        ranks = {order[1:]: i for i, order in enumerate(sorted((o for o, _ in found.values()), key=lambda o: o[1:]))}
        self.ways = {stack: (order[0], ranks[order[1:]], step) for stack, (order, step) in found.items()}

    def agreed(self) -> list:
        """Steps that all repairs share, and forget them."""
        ends = [step for *_, step in self.ways.values()]
        while ends[0] and any(e is not ends[0] for e in ends):
            ends = [e[0] for e in ends]
        return _chain(ends[0])

    def finish(self) -> tuple[list, str]:
        """Steps of the best repair not taken out yet, and the roles inserted at the end."""
        complete = [way for stack, way in self._with_insertions().items() if stack[0] in ACCEPTED]
        _, _, inserted, step = min(complete, key=lambda way: way[:2])
        return _chain(step), inserted


def _chain(last: list | None) -> list:
    """Steps up to ``last`` in order; what follows it then starts from an empty step."""
    steps, at = [], last
    while at:
        steps.append(at[1:])
        at = at[0]
    if last:
        last.clear()
    return steps[::-1]


class Conversation:
    """Turns of one conversation on their way through the parser."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair = conv_id, Repair()
        self.seen, self.waiting, self.position = set(), [], 0
        self.limit = WAITING

    def fault(self, role: str, text: str) -> str | None:
        """The first fault of a turn."""
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        repeated = key in self.seen
        self.seen.add(key)
        said = text.rstrip(WHITE_SPACE)
        return "blank" if not said else "duplicate" if repeated else None if said[-1] in ".!?" else "truncated"

    def read(self, turn: int | None, role: str | None, text: str | None) -> list[tuple]:
        fault = self.fault(role or "", text or "")
        self.repair.read(role or "", fault in ("blank", "duplicate"), fault == "truncated")
        self.waiting.append((turn, role, text, fault))
        if len(self.waiting) < self.limit:
            return []
        rows = self._rows(self.repair.agreed())
        self.limit = max(WAITING, 2 * len(self.waiting))
        return rows

    def end(self) -> list[tuple]:
        steps, inserted = self.repair.finish()
        return self._rows(steps) + [self._inserted(i) for i in inserted]

    def _inserted(self, initial: str) -> tuple:
        self.position += 1
        return self.conv_id, self.position - 1, "I", None, ROLES[initial], "", None, None, INSERT

    def _rows(self, steps: list) -> list[tuple]:
        rows = []
        for (inserted, edit, new_role), (turn, role, text, fault) in zip(steps, self.waiting):
            rows += [self._inserted(i) for i in inserted]
            cost = DELETE if edit == "D" else REROLE * (edit == "R") + TRUNCATED * (fault == "truncated")
            rows.append((self.conv_id, self.position, edit, turn, new_role, text, role, fault, cost))
            self.position += 1
        del self.waiting[: len(steps)]
        return rows


REPAIRED = (
    "conv_id long, position long, edit string, turn long, role string, text string, old_role string, fault string, cost long"
)
_FIELDS = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in REPAIRED.split(", ")])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Cheapest repair of every conversation, as one row per turn and edit.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  ``edit`` is K (kept), R (given another role), D (deleted) or
    I (inserted, with an empty text).  All rows but the deleted ones make up
    the repaired conversation, in the order of ``position``; rows come out in
    that order within each partition.  ``fault`` names the first fault of a
    turn: blank, duplicate (same role and text as an earlier turn) or truncated
    (doesn't end in a full stop, exclamation or question mark).

    Turns without a number come first; equal numbers are ordered by role and
    text, and repeated rows count as further turns.  A NULL text is blank, and
    a NULL or unknown role fits nowhere.  Turns without ``conv_id`` form one
    conversation.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            rows = []
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    rows += current.end() if current else []
                    current = Conversation(conv_id)
                rows += current.read(turn, role, text)
            yield _batch(rows, _FIELDS)
        if current:
            yield _batch(current.end(), _FIELDS)

    ordered = (
        turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(repair, REPAIRED)


SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)
_SUMMARY_FIELDS = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in SUMMARY.split(", ")])


class _Summary:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.faults = conv_id, set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = 0
        self.before, self.edits, self.digest, self.empty = None, [], hashlib.sha256(), True

    def add(self, edit, turn, role, text, old_role, fault, cost) -> None:
        self.edits.append(edit)
        self.cost += cost
        if edit != "I":
            self.turns.add(turn)
            initial = (old_role or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in LEGAL
            self.before = initial
            if fault:
                self.faults[fault] += 1
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{role or ''}:{text or ''}".encode())
            self.empty = False

    def row(self) -> tuple:
        known = self.turns - {None}
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()


def repair_summaries(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and cost, edits and digest of its repair.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose
    roles may not follow each other.  The digest covers ``role:text`` of the
    repaired turns, joined by line breaks.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, position, *rest in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    done += [current.row()] if current else []
                    current = _Summary(conv_id)
                current.add(*rest)
            yield _batch(done, _SUMMARY_FIELDS)
        if current:
            yield _batch([current.row()], _SUMMARY_FIELDS)

    return repair_conversations(turns).mapInArrow(summarize, SUMMARY)
