"""Near-duplicate documents: an exact Jaccard join of their word 5-gram sets.

Two sets with a Jaccard index of 0.8 share an element among the fifth of each that
comes first in one common order, and two elements if one more is taken. So each
different set is entered in inverted lists of its first elements, and sets that are
alike meet in one. Frequent 5-grams come last in the order, and before them those that
would make long lists, so common passages form few of these.

Within a list only links that can still join two groups are tested: first each
document with the list's smallest, then documents of different groups. A list that has
many such pairs left is divided by a second element first, except for sets so large that
this would make more entries than the list has pairs. A test first
compares small outlines and profiles, which bound how much two sets can share; whole sets are
fetched only for the few pairs that the bound leaves open.

Pairs are found by short hashes, which can only add candidates: elements that share a
short hash stay apart in the count. Sizes, copies and links are decided by whole hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custrisk.llm import words
from custrisk.llm.components import components
from custrisk.sources import storage

SHINGLE = 5
#: A 5-gram is frequent if it is in this share of the documents; so at most 5-grams per document / share are.
FREQUENT = 0.002
LONG = 32  # entries of a list that is not long; and pairs to test for each entry of one that is not divided
WIDTH = 5  # bytes of an element's short hash
SLOTS = 1 << 26  # of a bitmap that tells which documents are wanted, or which elements make long lists: 8 MB
BINS = 64  # of the outline that every set has
PARITIES = [f"parity_{i}" for i in range(4)]  # of the elements in each of 256 bins, as bits


def _sets(part: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text; a shorter text counts as one shingle."""
    hashes, first, _, _ = words.word_hashes(part.column("text"), lower=True)
    runs = words.run_hashes(hashes, SHINGLE)
    for a, b in zip(first, first[1:]):
        yield np.unique(runs[a : b - SHINGLE + 1] if b - a >= SHINGLE else words.run_hashes(hashes[a:b], b - a) if b > a else runs[:0])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.blocks(batch):
            hashes, first, _, _ = words.word_hashes(part.column("text"), lower=True)
            element, count = np.unique(words.run_hashes(hashes, SHINGLE)[words.whole_runs(first, SHINGLE)] >> np.uint64(25), return_counts=True)
            often = count >= max(2, FREQUENT / 2 * part.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(element[often].astype(np.int64)), pa.array(count[often])], ["element", "n"])


def _profile(x: np.ndarray) -> bytes:
    """How many elements fall into each of a power of two of bins, about eight to a bin."""
    bins = 1 << (len(x) // 8).bit_length()
    return np.bincount((x & np.uint64(bins - 1)).astype(np.int64), minlength=bins).astype("<u4").tobytes()


def _outline(x: np.ndarray) -> bytes:
    """The elements in each of ``BINS`` bins, or 255 if there are more."""
    return np.minimum(np.bincount((x & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS), 255).astype("u1").tobytes()


def _parities(x: np.ndarray) -> list[int]:
    return np.packbits(np.bincount((x & np.uint64(255)).astype(np.int64), minlength=256).astype("u1") & 1).view("<i8").tolist()


def _parities_agree():
    """Whether pairs can be alike: sets differ in at least as many elements as their parities in bits, and alike ones in a ninth of both sizes at most."""
    return 9 * sum(F.bit_count(F.col(f"{p}_a").bitwiseXOR(F.col(f"{p}_b"))) for p in PARITIES) <= F.col("n_a") + F.col("n_b")


def _most_shared(x: bytes, y: bytes) -> tuple[int, int]:
    """(the most elements that sets of these profiles can share, the sizes of both sets together)."""
    a, b = sorted((np.frombuffer(p, "<u4") for p in (x, y)), key=len)
    b = b.reshape(-1, len(a)).sum(0)
    return int(np.minimum(a, b).sum()), int(a.sum() + b.sum())


def _first(n: int) -> int:
    """How many elements of a set of this size come first: one of them is in every set that is alike."""
    return n - -(-4 * n // 5) + 1


def _in_order(whole: np.ndarray, frequent: np.ndarray, common: np.ndarray | None = None) -> np.ndarray:
    """Short hashes of a set's elements in the order that all sets share: by hash, but those in the bitmap ``common`` late and ``frequent`` ones last."""
    x = whole >> np.uint64(25)
    late = np.zeros(len(x), np.uint8)
    if common is not None:
        slot = (x & np.uint64(SLOTS - 1)).astype(np.int64)
        late = common[slot >> 3] >> (slot & 7).astype(np.uint8) & 1
    if len(frequent):
        late[frequent[np.minimum(np.searchsorted(frequent, x), len(frequent) - 1)] == x] = 2
    return x[np.argsort(late, kind="stable")]


def _first_elements(frequent):
    """How many sets of a block have each element among their first ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.blocks(batch):
                first = [_in_order(x, frequent.value)[: _first(len(x))] for x in _sets(part) if len(x)]
                if first:
                    element, n = np.unique(np.concatenate(first), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(element.astype(np.int64)), pa.array(n)], ["element", "n"])

    return count


def _bitmap(slots: DataFrame) -> np.ndarray:
    """The column ``slot``, numbers from 1 to ``SLOTS``, as the bits of 32768 slots a row."""
    parts = slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap = np.zeros((SLOTS // 32768, 4096), "u1")
    for bucket, bits in parts.collect():
        bitmap[bucket - 1] |= np.frombuffer(bits, "u1")
    return bitmap


def _ordered(frequent, common):
    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.blocks(batch):
                rows = []
                for whole in _sets(part):
                    x = _in_order(whole, frequent.value, common.value)
                    same = int(np.bitwise_xor.reduce(words.mix(whole)).astype(np.int64)) if len(x) else 0
                    rows.append((len(x), same, *_parities(whole), _outline(x), _profile(x), x[: _first(len(x)) + 1].astype("<u8").view("u1").reshape(-1, 8)[:, :WIDTH].tobytes()))
                columns = (pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * (2 + len(PARITIES)) + [pa.binary()] * 3))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n", "same", *PARITIES, "outline", "profile", "elements"])

    return order


def _elements(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // WIDTH, 8), "u1")
    out[:, :WIDTH] = np.frombuffer(packed, "u1").reshape(-1, WIDTH)
    return out.view("<u8").ravel()


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = [_elements(x.as_py())[: _first(n)] for n, x in zip(batch.column("n").to_pylist(), batch.column("elements"))]
            at = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).astype(np.int64)), batch.column("doc_id").take(at), batch.column("n").take(at)], ["key", "doc_id", "n"])


def _divided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of long lists, each under its element and every later one of the set's first elements."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = []
        for key, n, times, packed in zip(*(batch.column(c).to_pylist() for c in ("key", "n", "times", "elements"))):
            boundary, new = 2.5 * times, []  # up to this size, a set has fewer first elements than half the list
            if n <= boundary:
                x, e = _elements(packed), np.uint64(key)
                place = np.flatnonzero(x == e)[:1]
                new.append(words.mix(e ^ words.mix(x[place[0] + 1 :] if len(place) else x)).astype(np.int64))  # another text with this doc_id may lack it
            if n > 0.8 * boundary:  # sets just below the boundary can be like sets above it
                new.append(np.array([key]))
            keys.append(np.concatenate(new))
        at = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), *(batch.column(c).take(at) for c in ("doc_id", "n", "g"))], ["key", "doc_id", "n", "g"])


def _shared(entries: DataFrame) -> DataFrame:
    """Lists of two entries or more, with their length and smallest document; each entry is shuffled once."""
    whole = Window.partitionBy("key")
    found = entries.withColumns({"times": F.count("*").over(whole), "least": F.min(F.struct("doc_id", "n")).over(whole)})
    return found.where("times > 1").select("key", "doc_id", "n", "times", F.col("least.doc_id").alias("b"), F.col("least.n").alias("n_b"))


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.blocks(batch):
            packed = pa.array([words.pack(x, "<u8") if len(x) else None for x in _sets(part)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed], ["doc_id", "elements"]).filter(packed.is_valid())


def _slot():
    return 1 + F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))  # bitmap functions count from 1


def _only(texts: DataFrame, named: DataFrame) -> DataFrame:
    """The texts of the named documents, and perhaps a few others, without a shuffle of all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(_bitmap(named.select(_slot().alias("slot"))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, bit = (batch.column(c).to_numpy() for c in ("bucket", "bit"))
            set_bits = shared.value[bucket - 1, bit // 8] >> (bit % 8) & 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(set_bits == 1))

    placed = texts.where("doc_id is not null").select("doc_id", "text", F.bitmap_bucket_number(_slot()).alias("bucket"), F.bitmap_bit_position(_slot()).alias("bit"))
    return placed.mapInArrow(keep, "doc_id long, text string")


def _test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(s.as_py(), "<u8") for s in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            alike.append(100 * both >= 80 * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _stored(rows: DataFrame) -> DataFrame:
    return storage.stored(rows, "near-duplicates")


def _screen_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose outlines leave too little to share; what an outline cuts off counts as shared."""
    for batch in batches:
        x, y = (words.text_bytes(batch.column(c))[0].reshape(-1, BINS) for c in ("outline_a", "outline_b"))
        n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
        most = np.minimum(x, y).sum(1, dtype=np.int64) + n_a - x.sum(1, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(100 * most >= 80 * (n_a + n_b - most)))


def _screened(pairs: DataFrame) -> DataFrame:
    left = pairs.where(_parities_agree()).select("a", "b", "n_a", "n_b", "outline_a", "outline_b")
    return left.mapInArrow(_screen_outlines, "a long, b long")


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = [_most_shared(x.as_py(), y.as_py()) for x, y in zip(batch.column("x"), batch.column("y"))]
        open_pairs = pa.array([100 * most >= 80 * (sizes - most) for most, sizes in bounds], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(open_pairs)


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    x, y = (sets.select(F.col("doc_id").alias(k), F.col(column).alias(v)) for k, v in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b")


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a > b) whose sets are alike."""
    likely = _stored(_with_both(pairs, sets, "profile").mapInArrow(_screen, "a long, b long"))
    named = likely.select(F.explode(F.array("a", "b")).alias("doc_id"))
    wanted = _stored(_only(texts, named).mapInArrow(_whole_sets, "doc_id long, elements binary"))
    return _with_both(likely, wanted, "elements").mapInArrow(_test, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over links of Jaccard 0.8 or more.

    Reads doc_id (whole numbers) and text only. NULL text and texts without words
    have an empty set and no links. Rows that share a doc_id count as linked; a row
    without doc_id has no links and no component.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = texts.mapInArrow(_counts, "element long, n long").groupBy("element").agg(F.sum("n").alias("n"))
    total = texts.count()
    often = counts.where(F.col("n") >= max(2, FREQUENT * total)).collect()
    frequent = documents.sparkSession.sparkContext.broadcast(np.array(sorted(r[0] for r in often), dtype=np.uint64))
    first = texts.where("doc_id is not null").mapInArrow(_first_elements(frequent), "element long, n long").groupBy("element").agg(F.sum("n").alias("n"))
    common = documents.sparkSession.sparkContext.broadcast(_bitmap(first.where(F.col("n") > LONG).select((1 + F.col("element") % SLOTS).alias("slot"))).ravel())
    parities = ", ".join(f"{p} long" for p in PARITIES)
    sets = _stored(texts.mapInArrow(_ordered(frequent, common), f"doc_id long, n long, same long, {parities}, outline binary, profile binary, elements binary"))

    used = sets.where("n > 0 and doc_id is not null")
    copies = used.groupBy("n", "same").agg(F.min("doc_id").alias("first"))
    known = storage.cut_lineage(used.select("doc_id", "n", "same").join(copies, ["n", "same"]).select("doc_id", "first"))
    # equal sets would be in the same lists, so the first of them stands for all
    different = used.select("doc_id", "n", "elements").join(known.where("doc_id = first"), "doc_id", "left_semi")
    lists = _stored(_shared(different.mapInArrow(_keys, "key long, doc_id long, n long")))

    first_pairs = lists.where("doc_id > b and 5 * n >= 4 * n_b and 5 * n_b >= 4 * n").select(F.col("doc_id").alias("a"), "b", F.col("n").alias("n_a"), "n_b").distinct()
    outlines = used.select("doc_id", *PARITIES, "outline")
    for k in "ab":
        first_pairs = first_pairs.join(outlines.toDF(k, *[f"{c}_{k}" for c in outlines.columns[1:]]), k)
    links = storage.cut_lineage(_links(_screened(first_pairs), used, texts))
    groups = components(links)
    grouped = lists.select("key", "doc_id", "n", "times").join(groups, F.col("doc_id") == F.col("id"), "left").select("key", "doc_id", "n", "times", F.coalesce("component", "doc_id").alias("g"))
    mixed = grouped.groupBy("key").agg(F.min("g").alias("low"), F.max("g").alias("high")).where("low < high").select("key")
    left = _stored(grouped.join(mixed, "key"))
    parts = left.where(F.col("times") > LONG).groupBy("key", "times", "g").agg(F.count("*").alias("m"))
    wide = parts.groupBy("key", "times").agg(F.sum(F.col("m") * F.col("m")).alias("within")).where(F.col("times") * F.col("times") - F.col("within") > 2 * LONG * F.col("times"))
    wide = storage.cut_lineage(wide.select("key"))
    divided = left.join(wide, "key", "left_semi").join(used.select("doc_id", "elements"), "doc_id").mapInArrow(_divided, "key long, doc_id long, n long, g long")
    entries = left.join(wide, "key", "left_anti").select("key", "doc_id", "n", "g").union(divided)
    open_lists = _stored(entries.join(outlines, "doc_id").select("key", "doc_id", "n", "g", *outlines.columns[1:]))
    x, y = (open_lists.toDF("key", k, *[f"{c}_{k}" for c in open_lists.columns[2:]]) for k in "ab")
    rest = x.join(y, "key").where("a > b and g_a != g_b and 5 * n_a >= 4 * n_b and 5 * n_b >= 4 * n_a")
    more = _links(_screened(rest).distinct(), used, texts)
    repeats = known.where("doc_id > first").toDF("a", "b")
    final = components(links.union(more).union(repeats))
    return sets.join(final, F.col("doc_id") == F.col("id"), "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
