"""Removal of passages that an earlier document already has, by seeds that are extended both ways.

Every window of 13 words is anchored at the smallest hash among its nine runs of
five words (winnowing), so equal windows have equal anchors and an anchor serves
about five windows. Anchor occurrences of all documents meet by hash, each with
the hashes of the windows around it; anchors that only one document has are
dropped at once, and for the others the windows tell how far each match extends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrisk.llm import words

WINDOW = 13
SEED = 5
BUCKET_BYTES = 4 << 20  # of text for each bucket of anchors
ANCHORS = "bucket int, anchor binary, doc binary, start binary, windows binary, hashes binary"
FOUND = "doc_id long, starts binary"


def anchor_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor hash, text, first window's word, number of windows, hash of every window), over consecutive windows with one anchor."""
    at = words.whole_runs(first, WINDOW)
    if not len(at):
        return (np.zeros(0, np.uint64), at, at, at, np.zeros(0, np.uint64))
    seeds, every = words.run_hashes(hashes, SEED), words.run_hashes(hashes, WINDOW)
    least = seeds[: len(every)].copy()
    for i in range(1, WINDOW - SEED + 1):
        np.minimum(least, seeds[i : i + len(every)], out=least)
    least, text = least[at], np.searchsorted(first, at, "right") - 1
    new = np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))
    begin = np.flatnonzero(new)
    return least[begin], text[begin], at[begin] - first[text[begin]], np.diff(np.append(begin, len(at))), every[at]


def _spans(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """One row for each document, with the starts of its repeated windows."""
    order = np.argsort(doc, kind="stable")
    doc, start = doc[order], start[order]
    begin = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])) if len(doc) else np.zeros(0, int)
    return pa.RecordBatch.from_arrays([pa.array(doc[begin], pa.int64()), pa.array([words.pack(x, "<u4") for x in np.split(start, begin[1:])][: len(begin)], pa.binary())], ["doc_id", "starts"])


def _later(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same key, for each occurrence."""
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    begin = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    least = np.repeat(doc[begin], np.diff(np.append(begin, len(key))))
    out = np.empty(len(key), bool)
    out[order] = doc > least
    return out


def _expand(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(run, place in the run) of each window."""
    run = np.repeat(np.arange(len(count)), count)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)


def _seeds(buckets: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for x in batches for b in words.blocks(x)):
            hashes, first, _, _ = words.word_hashes(batch.column("text"))
            anchor, text, start, count, every = anchor_runs(hashes, first)
            if not len(anchor):
                continue
            doc = batch.column("doc_id").to_numpy(zero_copy_only=False)[text].astype(np.int64)
            # a run that a smaller document of this block has in full is settled here, so common passages leave a block once
            known = _later(words.mix(anchor + np.add.reduceat(words.mix(every + words.mix(_expand(count)[1].astype(np.uint64))), np.cumsum(count) - count)), doc)
            run, place = _expand(count)
            settled = _row(int(anchor[0] % np.uint64(buckets)), anchor[:0], doc[run][known[run]], (start[run] + place)[known[run]], count[:0], every[:0])
            keep, every = ~known, every[~known[run]]
            anchor, doc, start, count = anchor[keep], doc[keep], start[keep], count[keep]
            bucket = (anchor >> np.uint64(16)) % np.uint64(buckets)  # anchors are minima, so their top bits are uneven
            order = np.argsort(bucket, kind="stable")
            run, place = _expand(count[order])
            every = every[(np.cumsum(count) - count)[order][run] + place]
            ends = np.cumsum(count[order])
            edges = [0, *(np.flatnonzero(np.diff(bucket[order])) + 1).tolist(), len(order)]
            rows = [
                _row(int(bucket[order[a]]), anchor[order[a:b]], doc[order[a:b]], start[order[a:b]], count[order[a:b]], every[ends[a - 1] if a else 0 : ends[b - 1]])
                for a, b in zip(edges, edges[1:]) if b > a
            ]
            yield from pa.Table.from_batches([settled, *rows]).combine_chunks().to_batches()

    return find


def _row(bucket: int, anchor, doc, start, count, every) -> pa.RecordBatch:
    packed = (words.pack(anchor, "<u8"), *map(words.pack_near, (doc, start, count)), words.pack(every, "<u8"))
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), *(pa.array([x], pa.binary()) for x in packed)], ["bucket", "anchor", "doc", "start", "windows", "hashes"])


def _extend(table: pa.Table) -> pa.Table:
    """The repeated windows among a bucket's anchors, with those that were settled before."""
    is_settled = pa.compute.equal(pa.compute.binary_length(table.column("anchor")), 0)
    settled, table = table.filter(is_settled), table.filter(pa.compute.invert(is_settled))
    old = [words.unpack_near(settled.column(c)) for c in ("doc", "start")]
    anchor, every = (words.unpack(table.column(c), "<u8") for c in ("anchor", "hashes"))
    doc, start, count = (words.unpack_near(table.column(c)) for c in ("doc", "start", "windows"))
    _, same, times = np.unique(anchor, return_inverse=True, return_counts=True)
    run, place = _expand(count)
    shared = (times[same] > 1)[run]
    run, place, every = run[shared], place[shared], every[shared]
    again = _later(words.mix(anchor[run] ^ words.mix(every + np.uint64(1))), doc[run]) if len(run) else shared[:0]
    return pa.Table.from_batches([_spans(np.append(doc[run][again], old[0]), np.append((start[run] + place)[again], old[1]))])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.blocks(batch):
            _, first, begins, ends = words.word_hashes(part.column("text"))
            rows = []
            for i, (text, found) in enumerate(zip(part.column("text"), part.column("found"))):
                a, b = first[i], first[i + 1]
                gone = np.zeros(b - a + 1, np.int64)
                for starts in found.as_py() or ():
                    at = np.frombuffer(starts, "<u4")
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + WINDOW, -1)
                keep = np.cumsum(gone)[: b - a] == 0
                base, raw = int(begins[a]) if b > a else 0, (text.as_py() or "").encode()
                lead = _lead(raw)
                rows.append((int(b - a), int((~keep).sum()), b" ".join(raw[s:e] for s, e in zip((begins[a:b][keep] - base + lead).tolist(), (ends[a:b][keep] - base + lead).tolist())).decode()))
            columns = list(zip(*rows))
            others = [c for c in part.schema.names if c not in ("text", "found")]
            new = (pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string())))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), *new], [*others, "n_words", "n_removed", "kept"])


def _lead(raw: bytes) -> int:
    """Bytes before the first word."""
    return len(raw) - len(raw.lstrip(b" \t\n\x0b\x0c\r"))


def remove_repeats(documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove each word in a window of 13 words that also starts in a document with a smaller doc_id.

    Windows are judged on the input. Returns doc_id, the columns to ``carry``, n_words,
    n_removed and kept (the remaining words, joined by single spaces). Reads doc_id (whole
    numbers), text and these columns only. NULL text has no words, and an empty table gives
    no rows. A row without doc_id keeps its text and removes nothing elsewhere; rows with
    the same doc_id and different texts are not supported. A long text is read whole, by one task.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *carry)
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    known = texts.select("doc_id", "text").where("doc_id is not null and text is not null")
    found = known.mapInArrow(_seeds(size // BUCKET_BYTES + 1), ANCHORS).groupBy("bucket").applyInArrow(_extend, FOUND)
    spans = found.groupBy("doc_id").agg(F.collect_list("starts").alias("found"))  # within one document
    schema = texts.drop("text").schema.add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return texts.join(spans, "doc_id", "left").mapInArrow(_cut, schema)
