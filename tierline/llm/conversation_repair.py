"""Cheapest repair of conversations whose messages are damaged or out of order.

A sound conversation is empty, or an optional system message and then turns of user and
assistant.  Four edits make one of any list of messages: keep, change the role, delete,
insert an empty message.  What the rest of a conversation costs depends only on whose
turn it is, so four costs behind each message decide the whole repair.  They are worked
out from the end, kept only at every sqrt(n)-th message, and worked out again stretch by
stretch while the repair walks forward.  A task holds one byte a message besides these,
and never the texts of a conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.workspace import new_dir

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Messages whose codes are put together before they travel.
RUN = 1 << 20

# Who spoke last: nobody, the system, the user, the assistant.  NEXT is who must speak then.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FAULTS = (None, "truncated", "duplicate", "blank")
NEVER = math.inf
EDITS = {
    "step": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string(), "turn": pa.int64(),
    "old_role": pa.string(), "fault": pa.string(), "cost": pa.int64(),
}


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Costs when messages may also be inserted at this place; more than two in a row never pay."""
    return tuple(min(costs[q], INSERT + costs[NEXT[q]], 2 * INSERT + costs[NEXT[NEXT[q]]]) for q in range(4))


END = _with_inserts([0, NEVER, NEVER, 0])


def _options(code: int) -> tuple[tuple[tuple[str, int, int], ...], ...]:
    """For each speaker before it, the edits of a message as (letter, cost, speaker after), ASCII-least first."""
    speaker, fault = (code >> 2) + 1, FAULTS[code & 3]
    more = TRUNCATED if fault == "truncated" else 0
    table = []
    for last in range(4):
        edits = [("D", DELETE, last)]
        if fault not in ("blank", "duplicate"):
            if speaker == NEXT[last] or (speaker == SYSTEM and last == START):
                edits.append(("K", more, speaker))
            edits.append(("R", REROLE + more, NEXT[last]))
        table.append(tuple(edits))
    return tuple(table)


OPTIONS = [_options(code) for code in range(16)]
#: Codes travel as letters from A.
FROM_LETTERS = bytes(max(0, c - 65) for c in range(256))


def _before(code: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Costs before a message from the costs after it."""
    return _with_inserts([min(cost + after[q] for _, cost, q in edits) for edits in OPTIONS[code]])


def cheapest_edits(codes: bytes) -> Iterator[tuple[str, int, int]]:
    """The cheapest edits of a conversation as (letter, cost, speaker after); of several, the ASCII-least.

    A code is ``4 * speaker + fault``: the speaker is 0 for system, 1 user, 2 assistant,
    3 anyone else, and the fault its place in ``FAULTS``.
    """
    n = len(codes)
    stretch = math.isqrt(n) + 1
    kept, costs = {n: END}, END
    for i in range(n - 1, -1, -1):
        costs = _before(codes[i], costs)
        if i % stretch == 0:
            kept[i] = costs
    last = START
    for first in range(0, n, stretch):
        until = min(first + stretch, n)
        behind = [kept[until]]
        for i in range(until - 1, first - 1, -1):
            behind.append(_before(codes[i], behind[-1]))
        behind.reverse()
        for i in range(first, until):
            here, after = behind[i - first], behind[i - first + 1]
            while True:
                choices = OPTIONS[codes[i]][last]
                letter, cost, then = choices[0]
                if cost + after[then] != here[last]:  # deleting does not pay; inserting comes next in the alphabet
                    if INSERT + here[NEXT[last]] == here[last]:
                        last = NEXT[last]
                        yield "I", INSERT, last
                        continue
                    letter, cost, then = next(e for e in choices[1:] if e[1] + after[e[2]] == here[last])
                last = then
                yield letter, cost, last
                break
    while END[last]:
        last = NEXT[last]
        yield "I", INSERT, last


def _speaker(role: Column) -> Column:
    """0 for roles in s (system), 1 in u (user), 2 in a (assistant), 3 for all others."""
    first = F.substring(role, 1, 1)
    return F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits: rows come in order, each conversation behind one row with its codes."""
    edits, codes, at, step = iter(()), b"", 0, 0
    for batch in batches:
        out = []
        types = [batch.schema.field("conv_id").type, *EDITS.values()]
        rows = (batch.column(name).to_pylist() for name in ("conv_id", "codes", "turn", "role", "text"))
        for key, header, turn, role, text in zip(*rows, strict=True):
            if header is not None:
                codes, at, step = header.encode().translate(FROM_LETTERS), 0, 0
                edits = cheapest_edits(codes)
                continue
            fault = FAULTS[codes[at] & 3]
            at += 1
            for letter, cost, speaker in edits:
                if letter == "D":
                    out.append((key, step, letter, None, None, turn, role, fault, cost))
                elif letter == "I":
                    out.append((key, step, letter, ROLES[speaker], "", None, None, None, cost))
                else:
                    new = role if letter == "K" else ROLES[speaker]
                    out.append((key, step, letter, new, text, turn, role, fault, cost))
                step += 1
                if letter != "I" and at < len(codes):
                    break
        columns = zip(*out, strict=True) if out else [()] * len(types)
        arrays = [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, names=["conv_id", *EDITS])


def repair_conversations(
    messages: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The edits that repair each conversation at the least cost, in order.

    Columns: ``key``, ``step`` (from 0), ``edit`` (K, R, D or I), ``role`` and ``text``
    afterwards (null if deleted), ``turn``, ``old_role``, ``fault`` and ``cost``.  The rows
    of a conversation lie together, in order.

    Messages are taken by turn (null first), then role and text.  A fault is blank,
    duplicate (the conversation had that role and text before) or truncated (no end mark).
    Blank and duplicate messages must go.  A null role or text counts as one space; null
    keys form one conversation; equal rows are duplicates.  An empty table gives none.
    """
    spark = messages.sparkSession
    rows = messages.select(
        F.col(key).alias("conv_id"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    # Sorted once with their texts; the place of a row is stored, and everything after goes by it.
    # The last key spreads equal rows, which a range could not divide otherwise.
    order = ["conv_id", "turn", "role", "text"]
    path = new_dir(spark, "conversation-order")
    spread = rows.withColumn("_any", F.monotonically_increasing_id() % 1009)
    ordered = spread.repartitionByRange(*order, "_any").sortWithinPartitions(*order).drop("_any")
    ordered.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)

    short = rows.select(
        "conv_id",
        "place",
        F.unhex(F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text"), 256)).alias("said"),
        _speaker(F.col("role")).alias("speaker"),
        F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1)).alias("end"),
    )
    firsts = short.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    sound = F.col("end").isin(".", "!", "?")
    fault = F.when(F.col("end") == "", 3).when(F.col("first").isNull(), 2).when(sound, 0).otherwise(1)
    coded = short.join(firsts, "place", "left").select(
        "conv_id", "place", F.chr(65 + 4 * F.col("speaker") + fault).alias("code")
    )

    def joined(frame: DataFrame, groups: list[str]) -> DataFrame:
        codes = F.array_join(F.sort_array(F.collect_list(F.struct("place", "code")))["code"], "")
        return frame.groupBy(*groups).agg(F.min("place").alias("place"), codes.alias("code"))

    runs = joined(coded.withColumn("run", F.floor(F.col("place") / RUN)), ["conv_id", "run"])
    headers = joined(runs, ["conv_id"]).select("conv_id", F.lit(-1).cast("long").alias("place"), F.col("code").alias("codes"))
    walk = rows.unionByName(headers, allowMissingColumns=True)
    walk = walk.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    kind = rows.schema["conv_id"].dataType.simpleString()
    edits = "step long, edit string, role string, text string, turn long, old_role string, fault string, cost long"
    return walk.mapInArrow(_edited, f"conv_id {kind}, {edits}").withColumnRenamed("conv_id", key)


class _Report:
    """What the edits of one conversation add up to; texts are hashed as they pass."""

    TYPES = {
        "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
        "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string(),
    }

    def __init__(self, key: object):
        self.key, self.first, self.last, self.turns = key, None, None, 0
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal, self.cost, self.audit, self.initial = 0, 0, bytearray(), None
        self.hash, self.between = hashlib.sha256(), b""

    def add(self, edit: str, role: str, text: str, turn: int, old_role: str, fault: str, cost: int) -> None:
        self.audit += edit.encode()
        self.cost += cost
        self.faults[fault] += 1
        if edit != "D":
            self.hash.update(self.between + f"{role}:{text}".encode())
            self.between = b"\n"
        if edit != "I":
            initial = old_role[:1]
            self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if turn is not None and turn != self.last:
                self.turns += 1
                self.first = turn if self.first is None else self.first
                self.last = turn

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        counts = [self.faults[f] for f in ("blank", "duplicate", "truncated")]
        return self.key, gaps, *counts, self.illegal, self.cost, self.audit.decode(), self.hash.hexdigest()


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report, kind = None, None

    def rows(done: list[_Report]) -> pa.RecordBatch:
        arrays = zip(zip(*(r.row() for r in done), strict=True), [kind, *_Report.TYPES.values()], strict=True)
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in arrays], names=["conv_id", *_Report.TYPES])

    for batch in batches:
        kind, done = batch.schema.field(0).type, []
        for key, step, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if step == 0:
                if report:
                    done.append(report)
                report = _Report(key)
            report.add(*edit)
        if done:
            yield rows(done)
    if report:
        yield rows([report])


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation from the result of ``repair_conversations``, whose order it needs.

    After the key: ``gaps`` (turn numbers missing between the first and the last), the
    numbers of ``blank``, ``duplicate`` and ``truncated`` messages and of ``illegal``
    neighbours (roles that may not follow each other), the total ``cost``, the letters of
    the edits as ``audit``, and the SHA-256 of the repaired ``role:text`` lines.
    """
    key, kind = edits.columns[0], edits.schema[0].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    found = edits.withColumnRenamed(key, "conv_id").mapInArrow(
        _reported, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string"
    )
    return found.withColumnRenamed("conv_id", key)
