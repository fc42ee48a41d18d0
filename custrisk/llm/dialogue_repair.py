"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn, then user and assistant turns in
alternation, or nothing at all. Each turn can be kept, given another role or deleted, and
empty turns can be inserted. The costs of the best repair depend only on what came last, so
a conversation needs four numbers a turn, counted from its end. Only those at checkpoints,
as many as the square root of its turns, are stored; walking forward, each block between two
checkpoints is counted again and gives the edits.

Turns travel twice: first as one byte each to find the edits, then with their texts, behind
the edits of their conversation, to be written. Neither pass holds more than a byte a turn
of one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custrisk.llm.turns import runs, turn_hash
from custrisk.sources import storage

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT = 2, 3, 2
# A turn's code is its role (system, user, assistant, other) plus four times its fault.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
LEFT_IN = {SOUND: 0, TRUNCATED: 1}  # what it costs not to delete a turn; the others must go
# What came last: nothing, system, user, assistant. The turn that may be added next leads to:
ADD = (2, 2, 3, 2)
ADDED = ("user", "user", "assistant", "user")
KEEP = ({0: 1}, {0: 2, 1: 2, 3: 2}, {2: 3}, {})
END = (0, 2 * INSERT, INSERT, 0)
FINISH = ("", "II", "I", "")
LEGAL = np.zeros((4, 4), bool)
LEGAL[[0, 1, 2], [1, 2, 1]] = True


@lru_cache(None)
def _before(after: tuple[int, ...], code: int) -> tuple[int, ...]:
    """Least cost of the rest for each thing that may have come last before this turn, from the costs after it."""
    fault, role = divmod(code, 4)
    costs = []
    for last in range(4):
        options = [DELETE + after[last]]
        if fault < BLANK:
            options.append(REROLE + LEFT_IN[fault] + after[ADD[last]])
            if last in KEEP[role]:
                options.append(LEFT_IN[fault] + after[KEEP[role][last]])
        costs.append(min(options))
    return tuple(min(costs[x], INSERT + costs[ADD[x]], 2 * INSERT + costs[ADD[ADD[x]]]) for x in range(4))


@lru_cache(None)
def _step(after: tuple[int, ...], code: int) -> tuple[tuple[int, ...], int]:
    """The costs before a turn, less the smallest of them, and that one; so few different vectors ever occur."""
    costs = _before(after, code)
    return tuple(c - min(costs) for c in costs), min(costs)


@lru_cache(None)
def _edit(after: tuple[int, ...], code: int, last: int) -> tuple[str, int]:
    """The ASCII-least of the cheapest edits up to and with this turn, and what comes last after them."""
    fault, role = divmod(code, 4)
    costs, edits = _before(after, code), ""
    while True:
        if DELETE + after[last] == costs[last]:
            return edits + "D", last
        if INSERT + costs[ADD[last]] == costs[last]:
            edits, last = edits + "I", ADD[last]
        elif last in KEEP[role] and fault < BLANK and LEFT_IN[fault] + after[KEEP[role][last]] == costs[last]:
            return edits + "K", KEEP[role][last]
        else:
            return edits + "R", ADD[last]


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and edits (Delete, Insert, Keep, Rerole) of the best repair; of equally good ones the ASCII-least."""
    size = isqrt(len(codes)) + 1
    costs, total, checkpoints = END, 0, {}
    for i in range(len(codes), 0, -1):
        if i % size == 0 or i == len(codes):
            checkpoints[i] = costs
        costs, least = _step(costs, codes[i - 1])
        total += least
    total, last, edits = total + costs[0], 0, []
    for start in range(0, len(codes), size):
        block = codes[start : start + size]
        after = [checkpoints[start + len(block)]]
        for code in block[:0:-1]:
            after.append(_step(after[-1], code)[0])
        for code, costs in zip(block, reversed(after)):
            edit, last = _edit(costs, code, last)
            edits.append(edit)
    return total, "".join(edits) + FINISH[last]


def _told(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text of every turn, without NULL texts, and ``said``, which orders turns of one number."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), turn_hash(role, text).alias("said"))


def find_edits(turns: DataFrame) -> DataFrame:
    """One row for each conversation: what is wrong with it, and the cheapest edits that mend it.

    turns: conv_id, turn (whole number), role, text; other columns are not read. A turn's first
    fault counts: blank, duplicate (role and text seen earlier), truncated (no final ``.``,
    ``!`` or ``?``). NULL turns come first; turns of one number are in the order of a hash of
    role and text; NULL roles and texts are empty; turns without conv_id are one conversation.
    No turns, no rows.
    Returns conv_id, gaps (numbers missing between the first and the last turn), blank,
    duplicate, truncated, illegal (neighbours whose roles can't follow each other), cost, audit
    (initials of the edits).
    """
    told = _told(turns)
    end = F.rtrim(F.col("text"), F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    earlier = Window.partitionBy("conv_id", "said").orderBy(F.col("turn").asc_nulls_first())
    marked = told.select(
        "conv_id", "turn", "said", role.alias("role"), F.when(end == "", BLANK).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND).alias("fault")
    )
    again = (F.row_number().over(earlier) > 1) & (F.col("fault") != BLANK)
    coded = marked.withColumn("code", (F.col("role") + 4 * F.when(again, DUPLICATE).otherwise(F.col("fault"))).cast("byte"))
    ordered = coded.select("conv_id", "turn", "said", "code").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "said", "code"
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, id_type = [], None
        for conv, parts in runs(batches, "conv_id"):
            codes, first, last, numbers = bytearray(), None, None, 0
            for part in parts:
                id_type = part.schema.field("conv_id").type
                codes += part.column("code").to_numpy(zero_copy_only=False).tobytes()
                turn = part.column("turn").drop_null().to_numpy(zero_copy_only=False)
                if len(turn):
                    numbers += int(np.count_nonzero(np.diff(turn))) + int(turn[0] != last)
                    first, last = turn[0] if first is None else first, turn[-1]
            found = np.frombuffer(codes, np.uint8)
            faults = np.bincount(found >> 2, minlength=4)
            cost, audit = cheapest_edits(bytes(codes))
            rows.append((
                conv, int(last) - int(first) + 1 - numbers if numbers else 0, int(faults[BLANK]), int(faults[DUPLICATE]), int(faults[TRUNCATED]),
                int(np.count_nonzero(~LEGAL[found[:-1] & 3, found[1:] & 3])), cost, audit,
            ))
            if len(rows) == 5000:
                yield _batch(rows, ["conv_id", *names, "audit"], [id_type, *[pa.int64()] * 6, pa.string()])
                rows = []
        if rows:
            yield _batch(rows, ["conv_id", *names, "audit"], [id_type, *[pa.int64()] * 6, pa.string()])

    return ordered.mapInArrow(judge, f"conv_id {kind}, {', '.join(f'{n} long' for n in names)}, audit string")


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def repair(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, from the result of :func:`find_edits` on the same turns.

    Returns conv_id, place (from 0), role, text, edit (``K``, ``R`` or ``I``). Each conversation's
    rows lie together and in order. Conversations of which nothing is left have no rows.
    """
    plans = edits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(b"").alias("said"))
    told = _told(turns).withColumn("turn", F.col("turn").cast("long"))
    both = plans.withColumn("is_turn", F.lit(False)).unionByName(told.withColumn("is_turn", F.lit(True)))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.col("turn").asc_nulls_first(), "said")
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "place", "role", "text", "edit"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, id_type = [], 0, None
        for conv, parts in runs(batches, "conv_id"):
            audit, at, place, last = None, 0, 0, 0
            for part in parts:
                id_type = part.schema.field("conv_id").type
                for role, text in zip(part.column("role"), part.column("text")):
                    if audit is None:
                        audit = text.as_py()
                        continue
                    while audit[at] == "I":
                        rows.append((conv, place, ADDED[last], "", "I"))
                        at, place, last = at + 1, place + 1, ADD[last]
                    if (edit := audit[at]) != "D":
                        role, text = role.as_py() if edit == "K" else ADDED[last], text.as_py()
                        last = KEEP["sua".index(role[0])][last]
                        rows.append((conv, place, role, text, edit))
                        place, held = place + 1, held + len(text)
                    at += 1
                    if held > 1 << 22 or len(rows) > 5000:
                        yield _batch(rows, names, [id_type, pa.int64(), pa.string(), pa.string(), pa.string()])
                        rows, held = [], 0
            for _ in audit[at:]:
                rows.append((conv, place, ADDED[last], "", "I"))
                place, last = place + 1, ADD[last]
        if rows:
            yield _batch(rows, names, [id_type, pa.int64(), pa.string(), pa.string(), pa.string()])

    return ordered.select("conv_id", "role", "text").mapInArrow(write, f"conv_id {kind}, place long, role string, text string, edit string")


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 (hexadecimal) of each repaired conversation, written as lines ``role:text``; reads rows as :func:`repair` leaves them."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, id_type = [], None
        for conv, parts in runs(batches, "conv_id"):
            found, between = hashlib.sha256(), ""
            for part in parts:
                id_type = part.schema.field("conv_id").type
                for role, text in zip(part.column("role"), part.column("text")):
                    found.update(f"{between}{role.as_py()}:{text.as_py()}".encode())
                    between = "\n"
            rows.append((conv, found.hexdigest()))
            if len(rows) == 5000:
                yield _batch(rows, ["conv_id", "sha256"], [id_type, pa.string()])
                rows = []
        if rows:
            yield _batch(rows, ["conv_id", "sha256"], [id_type, pa.string()])

    return repaired.select("conv_id", "role", "text").mapInArrow(digest, f"conv_id {kind}, sha256 string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """Faults and edits of each conversation, with the SHA-256 of the repaired one."""
    edits = storage.cut_lineage(find_edits(turns))
    found = digests(repair(turns, edits)).withColumnRenamed("conv_id", "_conv_id")
    joined = edits.join(found, edits["conv_id"].eqNullSafe(found["_conv_id"]), "left").drop("_conv_id")
    return joined.withColumn("sha256", F.coalesce("sha256", F.sha2(F.lit(b""), 256)))
