"""Repair of the turn structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and assistant turns by turns. The
edits come from a dynamic program over the turns: what the rest of the conversation costs from each
of four states. This is worked out from the end. Only every square-root-th cost vector is kept; the ones between are
worked out again, block by block, while the turns are read forward and edited.

A task reads each conversation twice, in order: first one small code per turn, then the turns themselves. It
holds the codes and the kept vectors, never the texts, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.corpus import small_batches

#: What each edit costs, and what an incomplete text that stays costs on top.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state a turn leads to, from each state and by the first letter of its role.
_AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The state that a new user or assistant turn leads to.
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_NEVER = 1 << 60
#: A turn's code is the place of its role's first letter here, plus 4 if it is truncated or 8 if it must go.
_LETTERS = "sua"

Costs = tuple[int, int, int, int]


def _with_insertions(costs: list[int]) -> Costs:
    nothing, system, user, assistant = costs
    best_user = min(user, INSERT + assistant)
    return (min(nothing, INSERT + best_user), min(system, INSERT + best_user), best_user, min(assistant, INSERT + user))


#: At the end, a conversation may be empty or end with an assistant turn.
_END = _with_insertions([0, _NEVER, _NEVER, 0])


def _choices(code: int, state: int, after: Costs) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn in alphabetical order: letter, cost with all that follows, and next state."""
    yield "D", DELETE + after[state], state
    if code < 8:
        extra = TRUNCATED if code >= 4 else 0
        kept = _AFTER.get((state, _LETTERS[code % 4: code % 4 + 1]))
        if kept is not None:
            yield "K", KEEP + extra + after[kept], kept
        yield "R", REROLE + extra + after[_NEXT[state]], _NEXT[state]


def _before(code: int, after: Costs) -> Costs:
    return _with_insertions([min(cost for _, cost, _ in _choices(code, state, after)) for state in range(4)])


class Repair:
    """The cheapest edits of one conversation, given the codes of its turns; of equals, the alphabetically first."""

    def __init__(self, codes: bytearray):
        self._codes, self._block = codes, max(1, math.isqrt(len(codes)))
        self._kept, costs = {len(codes): _END}, _END
        for n in range(len(codes) - 1, -1, -1):
            costs = _before(codes[n], costs)
            if n % self._block == 0:
                self._kept[n] = costs
        self._at, self._state, self._costs = 0, NOTHING, []

    def edit(self) -> list[tuple[str, int]]:
        """The edits up to and including that of the next turn: letters and the states they lead to."""
        first = self._at - self._at % self._block
        if self._at == first:
            end = min(first + self._block, len(self._codes))
            self._costs = [self._kept[end]]
            for n in range(end - 1, first - 1, -1):
                self._costs.append(_before(self._codes[n], self._costs[-1]))
            self._costs.reverse()
        here, after = self._costs[self._at - first], self._costs[self._at - first + 1]
        edits = []
        while True:
            left = here[self._state]
            options = [(letter, state) for letter, cost, state in _choices(self._codes[self._at], self._state, after) if cost == left]
            if INSERT + here[_NEXT[self._state]] == left:
                options.append(("I", _NEXT[self._state]))
            letter, self._state = min(options)
            edits.append((letter, self._state))
            if letter != "I":
                self._at += 1
                return edits

    def finish(self) -> list[tuple[str, int]]:
        """The turns to insert behind the last one."""
        edits = []
        while _END[self._state]:
            self._state = _NEXT[self._state]
            edits.append(("I", self._state))
        return edits


def repair_turns(conversations: DataFrame) -> DataFrame:
    """The turns of all conversations with their edits, in order, and the turns to insert.

    Turns are taken in the order of ``turn`` (nulls first), then role and text. A turn's ``fault`` is ``blank`` (no visible
    character), ``duplicate`` (role and text were there before), ``truncated`` (its last visible character ends no
    sentence) or null. ``edit`` is K (keep), R (give it the role that is due), D (delete) or I (insert an empty turn), and ``cost``
    what it costs. Blank and duplicate turns are always deleted. ``role`` and ``text`` are those after the edit, null
    for deleted turns. ``turn`` and ``given_role`` are as given, null for inserted turns.

    Null roles and texts count as empty. Rows without a ``conv_id`` are one conversation. Repeated rows are turns of their own, so all
    but the first are duplicates. No rows give no rows; other columns are not read. One task reads all turns of a
    conversation, one after another, and partitions hold whole conversations in order.
    """
    small_batches(conversations.sparkSession)
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    turns = (conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                                  F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("copy", F.row_number().over(copies))
             .withColumn("last", F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1))
             .withColumn("fault", F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
                         .when(~F.col("last").isin(".", "!", "?"), "truncated")))
    letter = F.array_position(F.array(*map(F.lit, _LETTERS)), F.substring("role", 1, 1))
    code = (F.when(letter > 0, letter - 1).otherwise(3) + F.when(F.col("fault").isin("blank", "duplicate"), 8).when(F.col("fault") == "truncated", 4).otherwise(0)).cast("int")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text", "copy"))
    nothing = F.lit(None)
    twice = F.array(F.struct(F.lit(0).alias("reading"), code.alias("code"), nothing.cast("long").alias("turn"), nothing.cast("string").alias("role"),
                             nothing.cast("string").alias("text"), nothing.cast("string").alias("fault")),
                    F.struct(F.lit(1).alias("reading"), code.alias("code"), "turn", "role", "text", "fault"))
    read_twice = (turns.withColumn("place", place).select("conv_id", "place", F.inline(twice))
                  .sortWithinPartitions("conv_id", "reading", "place")
                  .select("conv_id", "reading", "code", "turn", "role", "text", "fault"))
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, turn long, given_role string, fault string, edit string, cost long, role string, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, codes, repair = object(), bytearray(), None
        for batch in batches:
            out = []
            for conv_id, reading, code, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if reading == 0:
                    if repair is not None or conv_id != current:
                        if repair is not None:
                            out += [_inserted(current, state) for _, state in repair.finish()]
                        current, codes, repair = conv_id, bytearray(), None
                    codes.append(code)
                    continue
                if repair is None:
                    repair = Repair(codes)
                *added, (letter, state) = repair.edit()
                out += [_inserted(conv_id, s) for _, s in added]
                extra = TRUNCATED if fault == "truncated" else 0
                if letter == "D":
                    out.append((conv_id, turn, role, fault, letter, DELETE, None, None))
                elif letter == "K":
                    out.append((conv_id, turn, role, fault, letter, KEEP + extra, role, text))
                else:
                    out.append((conv_id, turn, role, fault, letter, REROLE + extra, _ROLES[state], text))
            yield _batch(out, batch.schema.field(0).type)
        if repair is not None:
            yield _batch([_inserted(current, state) for _, state in repair.finish()], batch.schema.field(0).type)

    return read_twice.mapInArrow(run, schema)


def _inserted(conv_id: object, state: int) -> tuple:
    return conv_id, None, None, None, "I", INSERT, _ROLES[state], ""


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    text = pa.string()
    types = [id_type, pa.int64(), text, text, text, pa.int64(), text, text]
    names = ["conv_id", "turn", "given_role", "fault", "edit", "cost", "role", "text"]
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


class _Summary:
    """What is known of a conversation from the edited turns read so far."""

    def __init__(self, conv_id: object):
        self.conv_id, self.edits, self.cost, self.illegal = conv_id, [], 0, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.digest, self.separator, self.letter = hashlib.sha256(), b"", None
        self.first = self.last = None
        self.distinct = 0

    def add(self, turn: int | None, given: str | None, fault: str | None, edit: str, cost: int, role: str | None, text: str | None) -> None:
        self.edits.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "D":
            self.digest.update(self.separator + f"{role}:{text}".encode("utf-8", "replace"))
            self.separator = b"\n"
        if edit == "I":
            return
        if self.letter is not None and self.letter + given[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.letter = given[:1]
        if turn is not None:
            self.distinct += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``, whose partitions and order this relies on.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count faults; ``illegal`` counts given neighbours
    whose roles can't follow each other. ``cost`` and ``audit`` are the edits' total cost and their letters.
    ``repaired_sha256`` is the digest of the repaired turns, written ``role:text`` and joined by line breaks.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [ids, *[pa.int64()] * len(counts), pa.string(), pa.string()]
            columns = list(zip(*rows)) or [()] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", *counts, "audit", "repaired_sha256"])

        summary = None
        for batch in batches:
            ids, done = batch.schema.field(0).type, []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if summary is None or conv_id != summary.conv_id:
                    if summary is not None:
                        done.append(summary.row())
                    summary = _Summary(conv_id)
                summary.add(*turn)
            yield batch_of(done)
        if summary is not None:
            yield batch_of([summary.row()])

    return repaired.mapInArrow(run, f"conv_id {id_type}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
