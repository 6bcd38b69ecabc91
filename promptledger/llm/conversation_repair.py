"""Repair of conversations by the cheapest edits that make their turns alternate.

A repaired conversation has an optional system turn and then pairs of a user's and an assistant's turn. Its turns
may be kept, given another role or deleted, and empty turns may be inserted. A path through a small graph stands for
a list of edits, and its weight is one integer: the cost in the high digits, the edits' letters in fixed places below,
padded with zeros at the end. The least integer is the cheapest list, and of equally cheap ones the first in
alphabetical order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = str.maketrans({"1": "D", "2": "I", "3": "K", "4": "R"})
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
#: What the turns so far amount to: nothing, a system turn, an open user turn, or complete pairs.
NOTHING, SYSTEM, ASKED, ANSWERED = range(4)
#: The state after a user's or assistant's turn is added, whichever is due.
DUE = {NOTHING: ASKED, SYSTEM: ASKED, ASKED: ANSWERED, ANSWERED: ASKED}
KEPT = {("s", NOTHING): SYSTEM, ("a", ASKED): ANSWERED} | {("u", s): ASKED for s in (NOTHING, SYSTEM, ANSWERED)}
#: Turns decided together. Any number gives the same edits.
WINDOW = 64
#: From any state, edits of at most this cost lead to where another state's edits would.
MOST_REGRET = 10
IMPOSSIBLE = 1 << 40
KNOWN_PATTERNS = 1 << 16
_known: dict[tuple[str, int | None], list[int]] = {}

REPAIRED = """conv_id bigint, place bigint, edit string, fault string, turn bigint, given_role string, role string,
text string"""
SUMMARY = """conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint,
audit string, repaired_sha256 string"""


def letter_bits(turns: int) -> int:
    """Bits below the cost: three for each letter of the longest useful list of edits."""
    return 3 * (3 * turns + 2)


def cheapest_edits(codes: str, end: int | None) -> list[int]:
    """:func:`least_weights`, remembered for patterns of turns that come again."""
    if (codes, end) not in _known:
        if len(_known) >= KNOWN_PATTERNS:
            _known.clear()
        _known[codes, end] = least_weights(codes, end)
    return _known[codes, end]


def least_weights(codes: str, end: int | None) -> list[int]:
    """Per starting state, the least weight of edits that lead over ``codes`` to state ``end`` (None: a whole
    conversation).

    A code is a turn's role initial (``o``: another role), in upper case if truncated, or ``x`` if it must go.
    """
    bits = letter_bits(len(codes))
    letters = (1 << bits) - 1

    def first(edit: int, rest: int, extra: int = 0) -> int:
        cost = (rest >> bits) + COSTS[edit] + extra
        return cost << bits | edit << bits - 3 | (rest & letters) >> 3

    after = [(0 if state == end else IMPOSSIBLE) << bits for state in range(4)]
    if end is None:
        after = [0, 0, first(INSERT, 0), 0]
        after[SYSTEM] = first(INSERT, after[ASKED])
    for code in reversed(codes):
        extra = TRUNCATED_COST if code.isupper() else 0
        here = []
        for state in range(4):
            ways = [first(DELETE, after[state])]
            if code != "x":
                ways.append(first(REROLE, after[DUE[state]], extra))
                if (code.lower(), state) in KEPT:
                    ways.append(first(KEEP, after[KEPT[code.lower(), state]], extra))
            here.append(min(ways))
        once = [first(INSERT, here[DUE[state]]) for state in range(4)]
        after = [min(here[state], once[state], first(INSERT, once[DUE[state]])) for state in range(4)]
    return after


class Repair:
    """The edits of one conversation, decided window by window.

    At a window's end each state keeps its cheapest history. Of histories the next window needs only cost and
    alphabetical rank, so weights stay short. Turns are released as soon as all histories agree on them.
    """

    def __init__(self) -> None:
        self.histories = {NOTHING: (0, 0, [])}
        self.codes, self.turns, self.waiting = [], [], []
        self.state = NOTHING

    def add(self, code: str, turn: tuple) -> Iterator[tuple]:
        """Take one more turn; gives the turns that are settled by now, with their edits."""
        self.codes.append(code)
        self.turns.append(turn)
        if len(self.codes) == WINDOW:
            yield from self._decide(range(4))

    def finish(self) -> Iterator[tuple]:
        """The rest of the conversation."""
        yield from self._decide([None])

    def _decide(self, ends) -> Iterator[tuple]:
        codes = "".join(self.codes)
        bits = letter_bits(len(codes))
        letters = (1 << bits) - 1
        best = {}
        for end in ends:
            weights = cheapest_edits(codes, end)
            best[end] = min(
                ((weights[s] >> bits) + cost << 2 | rank) << bits | weights[s] & letters
                for s, (cost, rank, _) in self.histories.items()
            )
        past = {rank: edits for _, rank, edits in self.histories.values()}
        limit = min(weight >> bits + 2 for weight in best.values()) + MOST_REGRET
        best = {end: weight for end, weight in best.items() if weight >> bits + 2 <= limit}
        order = sorted({weight & (4 << bits) - 1 for weight in best.values()})
        self.histories = {}
        for end, weight in best.items():
            audit = format(weight & letters, "o").zfill(bits // 3).rstrip("0").translate(LETTERS)
            edits = [*past[weight >> bits & 3], audit]
            self.histories[end] = (weight >> bits + 2, order.index(weight & (4 << bits) - 1), edits)
        self.waiting.append(self.turns)
        self.codes, self.turns = [], []
        while self.waiting and len({edits[0] for _, _, edits in self.histories.values()}) == 1:
            audit = [edits.pop(0) for _, _, edits in self.histories.values()][0]
            yield from self._apply(audit, iter(self.waiting.pop(0)))

    def _apply(self, audit: str, turns: Iterator[tuple]) -> Iterator[tuple]:
        for edit in audit:
            fault, turn, given, text = (None, None, None, "") if edit == "I" else next(turns)
            role = given
            if edit == "D":
                role = text = None
            elif edit == "K":
                self.state = KEPT[given[0], self.state]
            else:
                self.state = DUE[self.state]
                role = "user" if self.state == ASKED else "assistant"
            yield edit, fault, turn, given, role, text


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a turn: blank, a duplicate of an earlier one, or cut off before its last sentence ends."""
    end = text.rstrip(SPACES)[-1:]
    return "blank" if not end else "duplicate" if repeated else None if end in ".!?" else "truncated"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with the edits that repair it.

    Returns a row per given turn and per inserted one: ``conv_id``, ``place`` (from 1), ``edit`` (K keep, R other
    role, D delete, I insert), ``fault`` (blank, duplicate, truncated or null), ``turn`` and ``given_role`` as given,
    and ``role`` and ``text`` as repaired (null if deleted). Rows of a conversation follow each other in order.

    Turns are taken by ``turn``, nulls first, then by role and text. A null role or text reads as one space, and
    turns without a ``conv_id`` form one conversation. Other columns are ignored; an empty table gives no rows.

    A conversation goes through one task, which reads it in order and holds only turns that are not settled yet.
    """
    rows = turns.select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    ).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    order = ["conv_id", "turn", "role", "text"]
    rows = rows.withColumn("repeated", earlier).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "place", "edit", "fault", "turn", "given_role", "role", "text"]
        schema = pa.schema([(name, pa.int64() if i in (0, 1, 4) else pa.string()) for i, name in enumerate(names)])
        current, repair, place, out = None, None, 0, []

        def release(settled: Iterator[tuple]) -> None:
            nonlocal place
            for row in settled:
                place += 1
                out.append((current, place, *row))

        def table() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[] for _ in schema]
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for conv_id, turn, role, text, repeated in zip(*[c.to_pylist() for c in batch.columns]):
                if repair is None or conv_id != current:
                    if repair:
                        release(repair.finish())
                    current, repair, place = conv_id, Repair(), 0
                fault = fault_of(text, repeated)
                code = role[:1] if role[:1] in ("s", "u", "a") else "o"
                if fault in ("blank", "duplicate"):
                    code, text = "x", None
                release(repair.add(code.upper() if fault == "truncated" else code, (fault, turn, role, text)))
            yield table()
        if repair:
            release(repair.finish())
            yield table()

    return rows.select(*order, "repeated").mapInArrow(run, REPAIRED)


class Summary:
    """Counts, edits and running hash of one repaired conversation."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.first, self.last, self.numbers = conv_id, None, None, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", None), 0)
        self.illegal, self.cost, self.edits = 0, 0, []
        self.before, self.line_end, self.digest = None, "", hashlib.sha256()

    def add(self, edit: str, fault: str | None, turn: int | None, given: str | None, role: str, text: str) -> None:
        self.edits.append(edit)
        self.cost += COSTS["_DIKR".index(edit)]
        if edit != "I":
            self.faults[fault] += 1
            self.illegal += self.before is not None and self.before + given[:1] not in ("su", "ua", "au")
            self.before = given[:1]
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.numbers += turn != self.last
            self.last = turn
        if edit != "D":
            self.cost += TRUNCATED_COST * (fault == "truncated")
            self.digest.update(f"{self.line_end}{role}:{text}".encode())
            self.line_end = "\n"

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        counts = [self.faults[f] for f in ("blank", "duplicate", "truncated")]
        return (self.conv_id, gaps, *counts, self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, whose result must be passed on as it came.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``, ``duplicate`` and ``truncated``
    count faults; ``illegal`` counts neighbours that were given in an order other than system-user, user-assistant
    or assistant-user; ``cost`` and ``audit`` tell the edits; ``repaired_sha256`` is the hash of the repaired turns
    as lines ``role:text``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        schema = pa.schema([(name, pa.int64() if i < 7 else pa.string()) for i, name in enumerate(names)])

        def table(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)

        summary = None
        for batch in batches:
            done = []
            for conv_id, place, *turn in zip(*[column.to_pylist() for column in batch.columns]):
                if place == 1:
                    done += [summary.row()] if summary else []
                    summary = Summary(conv_id)
                summary.add(*turn)
            yield table(done)
        if summary:
            yield table([summary.row()])

    return repaired.mapInArrow(run, SUMMARY)
