"""A language model of three words with modified Kneser-Ney smoothing, counted in Spark and looked up in mapped files.

Counts are kept as sorted arrays of 64-bit hashes, one file for each bucket of
hashes, in the shared folder. Workers that score texts map the files, so they hold
only the pages that they touch, and the model may be larger than their memory.
Counts are summed within a block of texts before they are shuffled, and what begins
with a frequent word, or with two of them, is dealt to many buckets.

A triple counts how often it occurs. A pair counts the different words before it, or
its occurrences if it begins a text; a word counts the different words before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrisk.llm import words
from custrisk.sources import storage

BUCKET_BYTES = 16 << 20  # of text for each file
#: A word is frequent if it makes up this share of all words; so there are at most 1 / share.
FREQUENT = 0.001
SPREAD = 64  # buckets for what follows a frequent word
START, END = np.uint64(1), np.uint64(2)
#: What is known of a word: its count; as a first word, the counts of its pairs and how many of these are one, two, more; different words before it.
FIELDS = ("count", "pairs", "once", "twice", "often", "before")
CONTEXT = 4  # of a pair: occurrences of its triples, and how many different ones occur once, twice, more often
TABLE = "kind string, bucket int, keys binary, values binary, s0 long, s1 long, s2 long, s3 long, s4 long"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and an end, all in a row, and where each text begins."""
    hashes, first, _, _ = words.word_hashes(texts, lower=True)
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


def _previous(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    before = np.roll(tokens, 1)
    before[first[:-1]] = START
    return before


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return words.mix(a + words.mix(b))


def _bucket(word: np.ndarray, buckets: int) -> np.ndarray:
    return (words.mix(word) % np.uint64(buckets)).astype(np.int64)


def _pair_bucket(a: np.ndarray, b: np.ndarray, frequent: np.ndarray, buckets: int) -> np.ndarray:
    return (_bucket(a, buckets) + np.isin(a, frequent) * _bucket(b, SPREAD)) % buckets


def _triple_bucket(pair: np.ndarray, c: np.ndarray, wide: np.ndarray, buckets: int) -> np.ndarray:
    """``wide`` marks pairs of two frequent words."""
    return (_bucket(pair, buckets) + wide * _bucket(c, SPREAD)) % buckets


def _sum(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their rows of values."""
    order = np.argsort(keys, kind="stable")
    begin = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else np.zeros(0, int)
    return keys[order][begin], np.add.reduceat(values[order], begin, axis=0) if len(keys) else values


def _rows(kind: str, bucket: np.ndarray, keys: np.ndarray, values: np.ndarray, stats=(0, 0, 0, 0, 0)) -> Iterator[dict]:
    """A row for each bucket, with values in the narrowest type that holds them; keys of several words lie column by column. ``stats`` goes with the first."""
    order = np.argsort(bucket, kind="stable")
    edges = [0, *(np.flatnonzero(np.diff(bucket[order])) + 1).tolist(), len(order)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            at = order[a:b]
            found = values[at]
            yield {"kind": kind, "bucket": int(bucket[at[0]]), "keys": words.pack(keys[at].T, "<u8"), "values": words.pack(found, np.min_scalar_type(int(found.max())))} | {f"s{i}": int(x) for i, x in enumerate(stats)}
            stats = (0, 0, 0, 0, 0)


_SCHEMA = pa.schema([("kind", pa.string()), ("bucket", pa.int32()), ("keys", pa.binary()), ("values", pa.binary()), *((f"s{i}", pa.int64()) for i in range(5))])


def _count_words(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in words.blocks(b)):
            keys, counts = np.unique(_tokens(part.column("text"))[0], return_counts=True)
            values = np.zeros((len(keys), len(FIELDS)), np.int64)
            values[:, 0] = counts
            yield pa.RecordBatch.from_pylist(list(_rows("word", _bucket(keys, buckets), keys, values)), schema=_SCHEMA)

    return count


def _count_triples(buckets: int, frequent: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in words.blocks(b)):
            tokens, first = _tokens(part.column("text"))
            before = _previous(tokens, first)
            pairs = _pair(before, tokens)
            inner = np.delete(np.arange(len(tokens)), first[:-1])
            _, at, counts = np.unique(_pair(pairs[inner - 1], tokens[inner]), return_index=True, return_counts=True)
            order = np.argsort(before[inner[at]], kind="stable")  # equal words in a row compress well
            at, counts = inner[at[order]], counts[order]
            a, b, c = before[at - 1], before[at], tokens[at]
            bucket = _triple_bucket(pairs[at - 1], c, np.isin(a, frequent) & np.isin(b, frequent), buckets)
            rows = list(_rows("triple", bucket, np.stack([a, b, c], axis=1), counts))
            c, counts = np.unique(tokens[first[:-1]], return_counts=True)
            a = np.full(len(c), START)
            rows += _rows("pair", _pair_bucket(a, c, frequent, buckets), np.stack([a, c], axis=1), counts)
            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    return count


def _read(table: pa.Table, width: int, names: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Keys of ``names`` words each, and their rows of ``width`` values."""
    keys, values = [np.zeros((names, 0), np.uint64)], [np.zeros((0, width), np.int64)]
    for k, v in zip(table.column("keys"), table.column("values")):
        keys.append(np.frombuffer(k.as_py(), "<u8").reshape(names, -1))
        values.append(np.frombuffer(v.as_py(), f"<u{len(v.as_py()) // (keys[-1].shape[1] * width)}").reshape(-1, width).astype(np.int64))
    keys = np.concatenate(keys, axis=1)
    return keys[0] if names == 1 else keys, np.concatenate(values)


def _of_kind(table: pa.Table, kind: str) -> pa.Table:
    return table.filter(pyarrow.compute.equal(table.column("kind"), kind))


def _distinct(key: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[int, ...]]:
    """(where each distinct key is first, in their order, sums of their counts, how many of these are 1, 2, 3, 4 and any)."""
    order = np.argsort(key, kind="stable")
    begin = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)) if len(key) else np.zeros(0, int)
    times = np.add.reduceat(counts[order], begin) if len(key) else counts
    return order[begin], times, (*((times == i).sum() for i in range(1, 5)), len(times))


def _followers(times: np.ndarray) -> np.ndarray:
    return np.stack([times, times == 1, times == 2, times > 2], axis=1).astype(np.int64)


def _merge_words(table: pa.Table) -> pa.Table:
    """All that is known of a bucket's words, with how many have 1, 2, 3, 4 and any words before them."""
    keys, values = _sum(*_read(table, len(FIELDS)))
    before = values[:, FIELDS.index("before")]
    stats = [*((before == i).sum() for i in range(1, 5)), (before > 0).sum()]
    return pa.Table.from_pylist(list(_rows("word", np.full(len(keys), table.column("bucket")[0].as_py()), keys, values, stats)), schema=_SCHEMA)


def _merge_triples(buckets: int, frequent: np.ndarray, folder: str):
    def merge(table: pa.Table) -> pa.Table:
        """Save a bucket's triples and what follows its pairs; return its pairs, each with the number of different words before it."""
        bucket = table.column("bucket")[0].as_py()
        (a, b, c), counts = _read(_of_kind(table, "triple"), 1, 3)
        pair = _pair(a, b)
        key = _pair(pair, c)
        at, times, stats = _distinct(key, counts[:, 0])
        _save(folder, "triple", bucket, key[at], times)
        a, b, c, pair = a[at], b[at], c[at], pair[at]
        wide = np.isin(a, frequent) & np.isin(b, frequent)
        _save(folder, "context", bucket, *_sum(pair[~wide], _followers(times[~wide])))
        names, facts = _sum(pair[wide], _followers(times[wide]))  # other buckets have more of these
        at, before, _ = _distinct(_pair(b, c), np.ones(len(b), np.int64))
        order = np.argsort(b[at], kind="stable")
        at, before = at[order], before[order]
        rows = [*_rows("pair", _pair_bucket(b[at], c[at], frequent, buckets), np.stack([b[at], c[at]], axis=1), before, stats), *_rows("wide", _bucket(names, buckets), names, facts)]
        return pa.concat_tables([_of_kind(table, "pair").cast(_SCHEMA), pa.Table.from_pylist(rows, schema=_SCHEMA)])

    return merge


def _merge_pairs(buckets: int, folder: str):
    def merge(table: pa.Table) -> pa.Table:
        """Save a bucket's pairs, and what follows those of frequent words; return what they say about their words, with the stats of triples and pairs."""
        bucket = table.column("bucket")[0].as_py()
        _save(folder, "wide", bucket, *_sum(*_read(_of_kind(table, "wide"), CONTEXT)))
        (first, second), counts = _read(_of_kind(table, "pair"), 1, 2)
        key = _pair(first, second)
        at, times, stats = _distinct(key, counts[:, 0])
        _save(folder, "pair", bucket, key[at], times)
        facts = np.zeros((2 * len(at), len(FIELDS)), np.int64)
        facts[: len(at), 1:5] = _followers(times)
        facts[len(at) :, 5] = 1
        names, facts = _sum(np.concatenate([first[at], second[at]]), facts)
        of_triples = [pyarrow.compute.sum(table.column(f"s{i}")).as_py() for i in range(5)]
        said = [{"kind": kind, "bucket": bucket} | {f"s{i}": int(x) for i, x in enumerate(s)} for kind, s in (("triple", of_triples), ("pair", stats))]
        return pa.Table.from_pylist(said + list(_rows("word", _bucket(names, buckets), names, facts)), schema=_SCHEMA)

    return merge


def _save(folder: str, kind: str, bucket: int, keys: np.ndarray, values: np.ndarray) -> None:
    """Write sorted keys and their values as one file: the number of keys, the bytes of a value, all keys, all values."""
    if not len(keys):
        return
    fs, base = pyarrow.fs.FileSystem.from_uri(folder)
    size = np.min_scalar_type(int(values.max()))
    name = f"{base}/{kind}-{bucket}"
    with fs.open_output_stream(f"{name}.{TaskContext.get().taskAttemptId()}") as out:
        out.write(np.array([len(keys), size.itemsize], "<i8").tobytes())
        out.write(words.pack(keys, "<u8"))
        out.write(words.pack(values, size))
    fs.move(f"{name}.{TaskContext.get().taskAttemptId()}", name)  # a second attempt puts the same content there


def _save_words(folder: str):
    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                _save(folder, "word", batch.column("bucket")[i].as_py(), *_read(pa.Table.from_batches([batch.slice(i, 1)]), len(FIELDS)))
            yield pa.RecordBatch.from_arrays([batch.column("bucket")], ["bucket"])

    return save


class _Arrays:
    """The files of one kind, mapped when first needed; in a store without mapping, read."""

    def __init__(self, folder: str, kind: str, width: int):
        self.fs, base = pyarrow.fs.FileSystem.from_uri(folder)
        self.name, self.width, self.files = f"{base}/{kind}-", width, {}

    def _open(self, bucket: int):
        if bucket not in self.files:
            path = f"{self.name}{bucket}"
            if self.fs.get_file_info(path).type == pyarrow.fs.FileType.NotFound:
                self.files[bucket] = None
            else:
                data = np.memmap(path, "u1", "r") if self.fs.type_name == "local" else np.frombuffer(self.fs.open_input_file(path).readall(), "u1")
                n, size = data[:16].view("<i8").tolist()
                self.files[bucket] = data[16 : 16 + 8 * n].view("<u8"), data[16 + 8 * n :].view(f"<u{size}").reshape(-1, self.width)
        return self.files[bucket]

    def find(self, keys: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """The values of each key; zeros for unknown ones."""
        out = np.zeros((len(keys), self.width), np.int64)
        order = np.lexsort((keys, bucket))  # in the order of the files
        edges = [0, *(np.flatnonzero(np.diff(bucket[order])) + 1).tolist(), len(order)]
        for a, b in zip(edges, edges[1:]):
            if b > a and (found := self._open(int(bucket[order[a]]))):
                at = order[a:b]
                place = np.minimum(np.searchsorted(found[0], keys[at]), len(found[0]) - 1)
                known = found[0][place] == keys[at]
                out[at[known]] = found[1][place[known]]
        return out


def discounts(once: int, twice: int, three: int, four: int) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2 and more; halves where counts are missing."""
    if not (once and twice and three and four):  # without fours, all of a count of three would go
        return np.array([0, 0.5, 0.5, 0.5])
    y = once / (once + 2 * twice)
    return np.array([0, *np.clip([1 - 2 * y * twice / once, 2 - 3 * y * three / twice, 3 - 4 * y * four / three], 0.05, [1, 2, 3])])


@dataclass(frozen=True)
class Model:
    folder: str
    buckets: int
    frequent: np.ndarray
    tokens: int  # N: tokens that it learnt from
    words: int  # V: different ones
    triple_stats: tuple[int, ...]
    pair_stats: tuple[int, ...]
    word_stats: tuple[int, ...]


def learn(texts: DataFrame) -> Model:
    """Count the column ``text`` of all rows into a model in the shared folder; NULL counts as empty, so as an end alone."""
    spark: SparkSession = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES + 1)
    texts = texts.select("text")
    counts = storage.cut_lineage(texts.mapInArrow(_count_words(buckets), TABLE).groupBy("bucket").applyInArrow(_merge_words, TABLE))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys, values = _read(pa.Table.from_batches([batch.slice(i, 1)]), len(FIELDS))
                often = np.argsort(-values[:, 0])[: int(1 / FREQUENT)]
                yield pa.RecordBatch.from_arrays([pa.array(np.append(keys[often].view(np.int64), [0, 0])), pa.array(np.append(values[often, 0], [values[:, 0].sum(), 0])), pa.array(np.append(np.zeros(len(often), np.int64), [len(keys), 0]))], ["word", "n", "v"])

    found = storage.cut_lineage(counts.mapInArrow(totals, "word long, n long, v long"))
    n, v = found.where("word = 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).first()
    frequent = np.array([r[0] for r in found.where((F.col("word") != 0) & (F.col("n") >= max(1, FREQUENT * n))).collect()], np.int64).view(np.uint64)
    frequent = np.append(frequent, START)

    folder = storage.scratch_path(spark, "language-model")
    folder = folder if ":" in folder else f"file://{folder}"
    fs, base = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(base, recursive=True)
    pairs = texts.mapInArrow(_count_triples(buckets, frequent), TABLE).groupBy("bucket").applyInArrow(_merge_triples(buckets, frequent, folder), TABLE)
    facts = storage.cut_lineage(pairs.groupBy("bucket").applyInArrow(_merge_pairs(buckets, folder), TABLE))
    known = storage.cut_lineage(counts.union(facts.where("kind = 'word'")).groupBy("bucket").applyInArrow(_merge_words, TABLE))
    known.mapInArrow(_save_words(folder), "bucket int").count()
    tables = (facts.where("kind = 'triple'"), facts.where("kind = 'pair'"), known)
    stats = [tuple(int(x or 0) for x in t.agg(*(F.sum(f"s{i}") for i in range(5))).first()) for t in tables]
    return Model(folder, buckets, frequent, int(n), int(v), *stats)


_OPEN: dict[str, dict[str, _Arrays]] = {}  # of this worker
_WIDTHS = {"word": len(FIELDS), "pair": 1, "context": CONTEXT, "wide": CONTEXT, "triple": 1}


def _smoothed(times: np.ndarray, followers: np.ndarray, d: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability after a context with these followers; the lower order's where the context is unknown."""
    total = np.maximum(followers[:, 0], 1)
    back = np.where(followers[:, 0] > 0, followers[:, 1:] @ d[1:] / total, 1.0)
    return np.maximum(times - d[np.minimum(times, 3)], 0) / total + back * lower


def _scores(model: Model, texts: pa.Array) -> list[np.ndarray]:
    """(tokens, known tokens, base score, score) of each text."""
    files = _OPEN.get(model.folder) or _OPEN.setdefault(model.folder, {k: _Arrays(model.folder, k, w) for k, w in _WIDTHS.items()})
    tokens, first = _tokens(texts)
    before = _previous(tokens, first)
    distinct, at = np.unique(np.append(tokens, START), return_inverse=True)
    facts = files["word"].find(distinct, _bucket(distinct, model.buckets)).astype(float)
    e = discounts(*model.word_stats[:4])
    one, two, _, _, every = model.word_stats
    ends, previous = facts[:, 5], model.pair_stats[4]
    spare = (e[1] * one + e[2] * two + e[3] * (every - one - two)) / previous if previous else 1.0
    lower = (np.maximum(ends - e[np.minimum(ends, 3).astype(int)], 0) / max(previous, 1) + spare / (model.words + 1))[at[:-1]]
    context = facts[at[np.where(before == START, len(tokens), np.arange(len(tokens)) - 1)]]
    pairs = _pair(before, tokens)
    times = files["pair"].find(pairs, _pair_bucket(before, tokens, model.frequent, model.buckets))[:, 0]
    chance = _smoothed(times, context[:, 1:5], discounts(*model.pair_stats[:4]), lower)

    inner = np.delete(np.arange(len(tokens)), first[:-1])  # a text's first word has only its start before it
    earlier, common = pairs[inner - 1], np.isin(before, model.frequent)
    wide, bucket = common[inner - 1] & common[inner], _bucket(earlier, model.buckets)
    followers = np.zeros((len(inner), CONTEXT), np.int64)
    for kind, chosen in (("wide", wide), ("context", ~wide)):
        followers[chosen] = files[kind].find(earlier[chosen], bucket[chosen])
    times = files["triple"].find(_pair(earlier, tokens[inner]), _triple_bucket(earlier, tokens[inner], wide, model.buckets))[:, 0]
    chance[inner] = _smoothed(times, followers, discounts(*model.triple_stats[:4]), chance[inner])
    count = facts[at[:-1], 0]
    base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
    sums = [np.add.reduceat(x, first[:-1]) for x in ((count > 0).astype(np.int64), base, np.log10(chance))]
    return [np.diff(first), *sums]


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10 probabilities) of each whole text; NULL text is an end alone."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in words.blocks(b)):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, _scores(model, part.column("text")))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
