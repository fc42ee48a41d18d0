"""Packing pieces of text into sequences of fixed capacity with as little waste as possible.

How pieces combine depends on their lengths alone, so the plan is made from the
length histogram, which has at most ``capacity`` rows however many pieces there
are. A configuration linear program over it (how often to use each pattern of
lengths) is solved by multiplicative weights, with a knapsack dynamic program that
finds the best pattern for the current prices. Whole uses of patterns are taken
first; what rounding leaves over is packed best fit, longest first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custrisk.sources import storage

ROUNDS = 24
RATE = 0.05
#: Shares of the fractional solution to round down; the plan with the fewest sequences wins.
SHARES = (1.0, 0.9, 0.7, 0.4, 0.1)
Pattern = tuple[int, ...]


def best_fills(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """For each room from 0 to capacity, the length to take first in the most valuable fill of it (0: none)."""
    value, take = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        value[room], take[room] = value[room - 1], -1  # leave one unit empty
        fit = lengths[: np.searchsorted(lengths, room, "right")]
        if len(fit):
            gains = value[room - fit] + prices[: len(fit)]
            best = int(gains.argmax())
            if gains[best] > value[room]:
                value[room], take[room] = gains[best], fit[best]
    return take


def solve(histogram: dict[int, int], capacity: int) -> dict[Pattern, float]:
    """A fractional use of patterns that covers the histogram about evenly."""
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[x] for x in lengths.tolist()], dtype=float)
    place = {x: i for i, x in enumerate(lengths.tolist())}
    prices, uses, covered = lengths / capacity, defaultdict(float), np.zeros(len(lengths))
    for turn in range(1, ROUNDS + 1):
        take = best_fills(prices, lengths, capacity)
        for i, length in enumerate(lengths.tolist()):
            pattern, room = [length], capacity - length
            while room > 0 and take[room]:
                if take[room] > 0:
                    pattern.append(int(take[room]))
                room -= abs(int(take[room]))
            weight = counts[i] * length / sum(pattern) / ROUNDS
            uses[tuple(sorted(pattern, reverse=True))] += weight
            for x in pattern:
                covered[place[x]] += weight
        # lengths that patterns use too much get cheaper, the others dearer
        prices = lengths / capacity * np.exp(-RATE * np.clip(covered * ROUNDS / turn / counts - 1, -1, 1))
    return uses


def best_fit(left: Counter, capacity: int) -> list[tuple[Pattern, int]]:
    """Pack best fit, longest first, with equal sequences handled together."""
    groups: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)  # by free room
    rooms: list[int] = []

    def put(pattern: Pattern, n: int) -> None:
        room = capacity - sum(pattern)
        if room not in groups:
            insort(rooms, room)
        groups[room].append((pattern, n))

    for length in sorted(left, reverse=True):
        n = left[length]
        while n > 0:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                pattern, had = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
                used = min(n, had)
                if had > used:
                    put(pattern, had - used)
                put((*pattern, length), used)
                n -= used
            else:
                each = min(n, capacity // length)
                put((length,) * each, n // each)
                n %= each
    return [x for found in groups.values() for x in found]


def take_whole(uses: dict[Pattern, float], histogram: dict[int, int], share: float) -> tuple[list[tuple[Pattern, int]], Counter]:
    """Whole uses of the patterns, each rounded down from ``share`` of its fractional use, and the pieces left over."""
    left, chosen = Counter(histogram), []
    for pattern, use in sorted(uses.items(), key=lambda x: (-x[1], x[0])):
        need = Counter(pattern)
        n = min(int(share * use), *(left[x] // k for x, k in need.items()))
        if n > 0:
            chosen.append((pattern, n))
            left.subtract({x: n * k for x, k in need.items()})
    return chosen, +left


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns of lengths and how many sequences to fill with each; every piece is placed exactly once."""
    uses = {p: x for p, x in solve(histogram, capacity).items() if sum(p) == capacity} if histogram else {}
    plans = []
    for share in SHARES:
        chosen, left = take_whole(uses, histogram, share)
        plans.append(chosen + best_fit(left, capacity))
    return min(plans, key=lambda groups: sum(n for _, n in groups))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length of 1 to capacity, any other columns).

    Columns of these two names are replaced. Repeated rows each get a place of their
    own. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset", "_part", "_rank")
    stored = storage.cut_lineage(pieces.withColumn("_part", F.spark_partition_id()))
    counts = stored.groupBy("length", "_part").count()
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}  # at most capacity rows
    starts, sequences, offsets, used, last = [], [], [], Counter(), 0
    for pattern, n in plan(histogram, capacity):
        offset = 0
        for length in pattern:
            starts.append((length << 40) + used[length])
            sequences.append(last)
            offsets.append(offset)
            used[length] += n
            offset += length
        last += n
    order = np.argsort(np.array(starts, dtype=np.int64))
    table = pieces.sparkSession.sparkContext.broadcast([np.array(x, dtype=np.int64)[order] for x in (starts, sequences, offsets)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins, sequence, offset = table.value
        for batch in batches:
            key = (batch.column("length").to_numpy() << 40) + batch.column("_rank").to_numpy()
            at = np.searchsorted(begins, key, "right") - 1
            rest = batch.drop_columns(["_rank"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sequence[at] + key - begins[at]), pa.array(offset[at])], [*rest.schema.names, "sequence_id", "offset"])

    # a piece's rank among those of its length: the pieces in earlier partitions, then its place in its own
    before = F.coalesce(F.sum("count").over(Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = stored.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")))
    ranked = ranked.join(counts.select("length", "_part", before.alias("_before")), ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_rank") - 1)
    ranked = ranked.select(*pieces.columns, F.col("_rank").cast("long"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, length and ids, joined in the order of their offsets."""
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.expr("aggregate(transform({0}, x -> x.ids), cast('' as binary), (a, x) -> concat(a, x))".format("sort_array(collect_list(struct(offset, ids)))")).alias("ids"))
