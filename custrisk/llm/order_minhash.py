"""Fingerprints whose likeness follows edit distance: order min-hash over word sequences.

Each run of three words is numbered by its occurrence in the text, so repetition
counts. Hashes deal the numbered runs to 64 slots; each slot keeps its two smallest,
in the order in which they stand in the text, and hashes that pair. Moving or
replacing text changes the pairs that it touches and no others. All of it is
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \\x09-\\x0D"
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces; each of their characters counts as a word.
UNSPACED = "[\\x{E00}-\\x{EFF}\\x{1000}-\\x{109F}\\x{1780}-\\x{17FF}\\x{3040}-\\x{30FF}\\x{3400}-\\x{4DBF}\\x{4E00}-\\x{9FFF}\\x{F900}-\\x{FAFF}\\x{20000}-\\x{3FFFF}]"
RANGE_BYTES = 4 << 20
MAX_RANGES = 10_000  # from 40 GB on, ranges grow instead


def signature(rows: DataFrame, text: str) -> DataFrame:
    """Replace the column ``text`` by ``signature``: at most 64 integers, slot * 65536 + 16 bits of the slot's pair.

    A text of one or two words counts as one run; one without words has an empty signature.
    """
    others = [c for c in rows.columns if c != text]
    spaced = F.split(F.col(text), f"[{SPACE}]+")
    words = F.filter(F.when(F.col(text).rlike(UNSPACED), F.split(F.col(text), f"[{SPACE}]+|(?<={UNSPACED})")).otherwise(spaced), lambda w: w != "")
    steps = [
        {"w": F.transform(words, lambda w: F.xxhash64(w))},
        {"n": F.size("w"), "b": F.expr("int(ceil(log2(size(w) + 2)))")},
        {"k": F.expr("transform(slice(w, 1, if(n = 0, 0, greatest(n - 2, 1))), (h, i) -> xxhash64(h, get(w, i + 1), get(w, i + 2)))")},
        # sorted by run, then position: equal runs are neighbours
        {"s": F.expr("sort_array(transform(k, (h, i) -> shiftleft(h, b) | i))"), "m": F.expr("shiftleft(1L, b) - 1")},
        # slot | hash of the run and its occurrence number | position; the number is how far back equal runs reach, found by halving steps
        {"q": F.expr(
            "sort_array(transform(s, (x, i) -> (xxhash64(get(k, int(x & m)), if(i > 0 and shiftright(x, b) = shiftright(get(s, i - 1), b), "
            "aggregate(transform(sequence(b, 0, -1), e -> int(shiftleft(1, e))), 0, (o, d) -> "
            "if(i >= o + d and shiftright(get(s, i - o - d), b) = shiftright(x, b), o + d, o)), 0)) & ~m) | (x & m)))"
        )},
        {"f": F.expr("filter(q, (x, i) -> i < 2 or shiftright(x, 58) != shiftright(get(q, i - 2), 58))")},
    ]
    for step in steps:
        rows = rows.withColumns(step)
    pair = (
        "transform(filter(transform(f, (x, i) -> struct(x as a, get(f, i + 1) as z, get(f, i - 1) as p)), "
        "t -> t.p is null or shiftright(t.p, 58) != shiftright(t.a, 58)), t -> int((shiftright(t.a, 58) + 32) * 65536 + (65535 & "
        "case when t.z is null or shiftright(t.z, 58) != shiftright(t.a, 58) then xxhash64(get(k, int(t.a & m))) "
        "when (t.a & m) < (t.z & m) then xxhash64(get(k, int(t.a & m)), get(k, int(t.z & m))) "
        "else xxhash64(get(k, int(t.z & m)), get(k, int(t.a & m))) end)))"
    )
    return rows.select(*others, F.expr(pair).alias("signature"))


def as_text(signature: Column) -> Column:
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the slots used by either text that hold the same pair; 1 for two empty signatures."""
    slots = lambda x: F.transform(x, lambda y: F.shiftright(y, 16))
    used = F.size(F.array_union(slots(a), slots(b)))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / used)


def with_next(rows: DataFrame, key: str, order: list[str], size: int) -> DataFrame:
    """Add ``next``, the row that follows in the order of ``key`` (no NULLs) and then ``order``; the first follows the last.

    The rows are shuffled once, by ranges of the key with about ``RANGE_BYTES`` of the
    ``size`` bytes each. A range's first row also visits the range before it.
    """
    columns, ranges = rows.columns, min(size // RANGE_BYTES + 1, MAX_RANGES)
    dealt = rows.select(key).repartitionByRange(int(ranges), key).groupBy(F.spark_partition_id()).agg(F.min(key).alias("first"))
    firsts = sorted(r["first"] for r in dealt.collect())  # one for each range
    if not firsts:
        return rows.withColumn("next", F.struct(*columns))
    known, n = F.array(*map(F.lit, firsts)), len(firsts)
    halves = F.array(*(F.lit(1 << i) for i in reversed(range(n.bit_length()))))
    own = F.aggregate(halves, F.lit(0), lambda at, step: F.when((at + step < n) & (F.get(known, at + step) <= F.col(key)), at + step).otherwise(at))
    place = lambda part, visits: F.struct(part.alias("part"), F.lit(visits).alias("visits"))
    places = F.when(F.get(known, F.col("own")) == F.col(key), F.array(place(F.col("own"), False), place((F.col("own") + n - 1) % n, True)))
    spread = rows.select(F.struct("*").alias("row"), key, own.alias("own")).select("row", F.explode(F.coalesce(places, F.array(place(F.col("own"), False)))).alias("place"))
    following = Window.partitionBy("place.part").orderBy("place.visits", f"row.{key}", *(f"row.{c}" for c in order))
    return spread.withColumn("next", F.lead("row").over(following)).where("not place.visits").select("row.*", "next")


def fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited version of it, and compare both with the next document's.

    The edit replaces the last quarter of the text by the start of the next
    document, in order of doc_id. Reads doc_id and text only; NULL text is empty.
    Rows without doc_id come back with no successor, so nothing is put in place of
    their last quarter. Rows that share a doc_id follow each other in the order of
    their texts. An empty table gives no rows. Long texts are read whole, each by one task.
    Returns doc_id, n_chars, edited, signature, edited_signature, near_edited, near_next.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    signed = signature(texts.withColumn("read", F.col("text")), "read")
    known = with_next(signed.where("doc_id is not null"), "doc_id", ["text"], size)
    unknown = signed.where("doc_id is null").withColumn("next", F.lit(None).cast(known.schema["next"].dataType))
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - quarter), F.left(F.coalesce("next.text", F.lit("")), quarter))
    rows = known.union(unknown).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), edited.alias("edited"), "signature",
        F.coalesce("next.signature", F.array().cast("array<int>")).alias("next_signature"),
    )
    return (
        signature(rows.withColumn("read", F.col("edited")).withColumnRenamed("signature", "own"), "read")
        .withColumnsRenamed({"signature": "edited_signature", "own": "signature"})
        .select(
            "doc_id", "n_chars", "edited", "signature", "edited_signature",
            likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
            likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
        )
    )
