"""Removal of byte strings that already occur earlier, by interval expansion on a Burrows-Wheeler transform.

A hash filter first finds where a repeated string of 100 bytes can be at all: every
100-byte window is anchored at its smallest 50-byte hash, and stretches with one
anchor meet by that hash. Stretches equal to an earlier one are settled there. Those
that share an anchor but differ go into one text per bucket. On its transform,
backward extension, breadth first, finds the borders between sorted suffixes in the
order of their common prefix; it stops at 100, and suffixes with no border between
them share at least 100 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrisk.llm import words
from custrisk.sources import storage

LENGTH = 100
SEED = 50  # short ones are shared by chance, long ones make more stretches
BUCKET_BYTES = 4 << 20
SCAN_BYTES = 1 << 18  # of text hashed at once, so that the arrays stay in the processor's cache
TRANSFORMS = 16  # texts to transform for each bucket of anchors; small ones sort faster
RUNS = "bucket int, anchor binary, doc binary, start binary, count binary, content binary"
STRETCH = "doc_id long, settled boolean, anchor binary, start binary, count binary"
PIECE = "bucket int, doc_id long, start long, piece binary"
_random = np.random.default_rng(20_250_702)
_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _first(key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether each occurrence is the earliest of its key."""
    order = np.lexsort((start, doc, key))
    out = np.zeros(len(key), bool)
    if len(key):
        out[order[np.append(True, np.diff(key[order]) != 0)]] = True
    return out


def _stretches(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor, text, start, number of windows, hash of the content) of each stretch of windows with one anchor."""
    at = words.whole_runs(begins, LENGTH)
    if not len(at):
        return np.zeros(0, np.uint64), at, at, at, np.zeros(0, np.uint64)
    powers, back = (np.cumprod(np.append(np.uint64(1), np.full(len(data), x, np.uint64))) for x in (_STEP, _BACK))
    sums = np.append(np.uint64(0), np.cumsum(_VALUES[data] * powers[:-1]))
    seeds = words.mix((sums[SEED:] - sums[:-SEED]) * back[: len(sums) - SEED])
    least = seeds
    span, width = 1, LENGTH - SEED + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[: len(least) - (width - span)], least[width - span :])[at]
    text = np.searchsorted(begins, at, "right") - 1
    # a window that starts with its anchor ends the stretch: an equal anchor in the next one is another place
    begin = np.flatnonzero(np.append(True, (np.diff(least) != 0) | (np.diff(text) != 0) | (seeds[at] == least)[:-1]))
    count = np.diff(np.append(begin, len(at)))
    a = at[begin]
    content = words.mix((sums[a + count - 1 + LENGTH] - sums[a]) * back[a] + count.astype(np.uint64))
    return least[begin], text[begin], a - begins[text[begin]], count, content


def _find(buckets: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in words.blocks(b)):
            found = []
            for few in words.blocks(part, size=SCAN_BYTES):
                anchor, text, start, count, content = _stretches(*words.text_bytes(few.column("text")))
                found.append((anchor, few.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[text], start, count, content))
            anchor, doc, start, count, content = map(np.concatenate, zip(*found))
            if not len(anchor):
                continue
            new = _first(content, doc, start)  # what repeats within the block needs no other block
            bucket = np.where(new, (anchor >> np.uint64(16)) % np.uint64(buckets), part.num_rows % buckets).astype(np.int64)
            order = np.lexsort((new, bucket))
            edges = [0, *(np.flatnonzero((np.diff(bucket[order]) != 0) | (np.diff(new[order].astype(int)) != 0)) + 1).tolist(), len(order)]
            rows = []
            for at in (order[a:b] for a, b in zip(edges, edges[1:])):
                names = anchor[at] if new[at[0]] else anchor[:0]  # no anchors: settled
                rows.append((int(bucket[at[0]]), words.pack(names, "<u8"), words.pack(doc[at], "<i8"), words.pack(start[at], "<u4"), words.pack(count[at], "<u4"), words.pack(content[at] if len(names) else content[:0], "<u8")))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 5))], ["bucket", "anchor", "doc", "start", "count", "content"])

    return find


def _by_document(doc, settled: bool, anchor, start, count) -> list[dict]:
    order = np.argsort(doc, kind="stable")
    edges = [*np.flatnonzero(np.append(True, np.diff(doc[order]) != 0)).tolist(), len(order)] if len(doc) else []
    return [
        {"doc_id": int(doc[at[0]]), "settled": settled, "anchor": words.pack(anchor[at], "<u8"), "start": words.pack(start[at], "<u4"), "count": words.pack(count[at], "<u4")}
        for at in (order[a:b] for a, b in zip(edges, edges[1:]))
    ]


_STRETCHES = pa.schema([("doc_id", pa.int64()), ("settled", pa.bool_()), ("anchor", pa.binary()), ("start", pa.binary()), ("count", pa.binary())])


def _meet(table: pa.Table) -> pa.Table:
    """Of a bucket's stretches: those that repeat an earlier one (settled), and those that share an anchor with a different one."""
    is_new = np.array([len(x.as_py()) > 0 for x in table.column("anchor")])
    old, new = table.filter(pa.array(~is_new)), table.filter(pa.array(is_new))
    read = lambda t, *names: [words.unpack(t.column(c), k) for c, k in names]
    where = (("doc", "<i8"), ("start", "<u4"), ("count", "<u4"))
    anchor, content, doc, start, count = read(new, ("anchor", "<u8"), ("content", "<u8"), *where)
    first = _first(content, doc, start)
    _, same, times = np.unique(anchor[first], return_inverse=True, return_counts=True)
    unsure = np.flatnonzero(first)[times[same] > 1]
    d, s, c = (np.concatenate([x[~first], y]) for x, y in zip((doc, start, count), read(old, *where)))
    rows = _by_document(d, True, np.zeros(len(d), np.uint64), s, c) + _by_document(doc[unsure], False, anchor[unsure], start[unsure], count[unsure])
    return pa.Table.from_pylist(rows, schema=_STRETCHES)


def _pieces(buckets: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                raw = row["text"].encode()
                for a, s, c in zip(*(np.frombuffer(row[k], t).tolist() for k, t in (("anchor", "<u8"), ("start", "<u4"), ("count", "<u4")))):
                    rows.append(((a >> 16) % buckets, row["doc_id"], s, raw[s : s + c - 1 + LENGTH]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.binary()))], ["bucket", "doc_id", "start", "piece"])

    return cut


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array of an integer text whose last symbol is its smallest and unique, by doubling ranks."""
    _, rank = np.unique(text, return_inverse=True)
    span = 1
    while True:
        key = rank.astype(np.int64) * (len(text) + 1) + np.append(rank[span:] + 1, np.zeros(min(span, len(text)), np.int64))[: len(text)]
        order = np.argsort(key)
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
        if rank[order[-1]] == len(text) - 1:
            return order
        span *= 2


def common_prefix_groups(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffix array, group of each place in it); suffixes in one group share at least ``length`` symbols.

    Each interval of suffixes with a common prefix is extended by every symbol that
    stands before one of them. An extension whose end has no border yet gets one
    there, of the present length; others can't lead to new borders and are dropped.
    """
    order = suffix_order(text)
    before = text[order - 1]
    back = np.empty(len(text), np.int64)  # where the suffix that is one symbol longer stands
    back[np.argsort(before, kind="stable")] = np.arange(len(text))
    border = np.zeros(len(text) + 1, bool)
    border[[0, -1]] = True
    low, high = np.array([0]), np.array([len(text)])
    bits = len(text).bit_length()
    for _ in range(length):
        size = high - low
        which = np.repeat(np.arange(len(low)), size)
        place = np.sort(back[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)] + (which << bits))
        which, place = place >> bits, place & ((1 << bits) - 1)
        symbol = text[order[place]]
        new = np.flatnonzero(np.append(True, (np.diff(which) != 0) | (np.diff(symbol) != 0)))
        begin, end = place[new], place[np.append(new[1:], len(place)) - 1] + 1
        fresh = ~border[end] | (end == len(text)) & ~border[begin]
        low, high = begin[fresh], end[fresh]
        border[high] = True
        if not len(low):
            break
    return order, np.cumsum(border[:-1]) - 1


def _repeats(table: pa.Table) -> pa.Table:
    """The windows of a bucket's pieces that occur earlier."""
    doc, begin = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
    pieces = [x.as_py() for x in table.column("piece")]
    size = np.array([len(x) + 1 for x in pieces])
    ends = np.cumsum(size)
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + len(pieces)
    text[ends - 1] = np.arange(len(pieces))[::-1]  # each piece ends in a symbol of its own, so no match crosses
    order, group = common_prefix_groups(text, LENGTH)
    piece = np.searchsorted(ends, order, "right")
    start = order - (ends - size)[piece]
    whole = start + LENGTH < size[piece]
    doc, start, group = doc[piece][whole], (begin[piece] + start)[whole], group[whole]
    later = np.zeros(len(group), bool)
    if len(group):
        by = np.lexsort((start, doc, group))
        head = np.flatnonzero(np.append(True, np.diff(group[by]) != 0))
        leader = np.repeat(by[head], np.diff(np.append(head, len(by))))
        later[by] = (doc[by] != doc[leader]) | (start[by] != start[leader])
    doc, start = doc[later], start[later]
    return pa.Table.from_pylist(_by_document(doc, True, np.zeros(len(doc), np.uint64), start, np.ones(len(doc), np.int64)), schema=_STRETCHES)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.blocks(batch):
            rows = []
            for text, found in zip(part.column("text"), part.column("found")):
                raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edge = np.zeros(len(raw) + 1, np.int64)
                for x in found.as_py() or ():
                    start, count = np.frombuffer(x["start"], "<u4").astype(np.int64), np.frombuffer(x["count"], "<u4")
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + count - 1 + LENGTH, -1)
                gone = np.cumsum(edge)[: len(raw)] > 0
                rows.append((len(raw), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) > 0).sum()), raw[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 3 + (pa.binary(),)))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Remove each byte in a 100-byte string that also starts earlier: in a smaller doc_id, or before it in the same text.

    Strings are judged on the input and never cross texts. Returns doc_id, n_bytes,
    n_removed, n_spans (runs of removed bytes) and kept (binary; a cut may fall within
    a character). Reads doc_id (whole numbers, unique) and text only; NULL text is
    empty; a row without doc_id stays whole and removes nothing elsewhere.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES + 1)
    known = texts.where("doc_id is not null and text is not null")
    met = known.mapInArrow(_find(buckets), RUNS).groupBy("bucket").applyInArrow(_meet, STRETCH)
    path = storage.scratch_path(documents.sparkSession, "stretches")
    met.write.parquet(path)
    met = documents.sparkSession.read.schema(STRETCH).parquet(path)
    unsure = known.join(met.where("not settled").drop("settled"), "doc_id").mapInArrow(_pieces(TRANSFORMS * buckets), PIECE)
    found = met.where("settled").unionByName(unsure.groupBy("bucket").applyInArrow(_repeats, STRETCH))
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("found"))  # within one document
    return texts.join(spans, "doc_id", "left").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
