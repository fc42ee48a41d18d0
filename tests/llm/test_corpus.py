"""Each operator against a plain version of itself, on small rows with odd ones among them. All texts are made up for the tests."""

import hashlib
import itertools
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer
from custrisk.llm import bpe, jaccard_join, language_model, order_minhash, packing, quality, repeats, sharding, suffixes, tokens, warc
from custrisk.sources import storage

SCHEMA = "doc_id long, text string, size string, shard string"
rng = np.random.default_rng(3)


def prose(n):
    return " ".join("".join(rng.choice(list("abcdeé"), rng.integers(2, 7))) for _ in range(n))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    base = [prose(int(n)) for n in rng.integers(20, 120, 12)]
    near = base[0].split(" ")
    near[3] = "Changed"
    passage = prose(40)
    found = [*base, base[0], base[0], " ".join(near), f"{prose(9)} {passage}", f"{passage}\n{prose(5)}", "x " * 300, None, "", " \t", "one", "ONE", "two words", f"{prose(3000)}", "<|endoftext|> Ünï \x07 ''s"]
    return list(enumerate(found))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b") for i, t in reversed(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows):
    return {r["doc_id"]: r for r in rows.collect()}


def test_repeated_passages(documents, empty, texts):
    found, seen = by_id(repeats.remove_repeats(documents)), {}
    for i, t in texts:
        w, gone = words(t), set()
        for k in range(len(w) - 12):
            if seen.setdefault(tuple(w[k : k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone))
        assert found[i]["kept"] == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert repeats.remove_repeats(empty).count() == 0


def test_different_windows_with_one_anchor_stay(spark):
    # two windows that start with the same five words and whose hashes agree in 32 bits
    rows = spark.createDataFrame([(i, f"a42502 run of five words n{n} b c d e f g h") for i, n in enumerate((228672, 185113))], "doc_id long, text string")
    for together in (rows.repartition(2, "doc_id"), rows.coalesce(1)):
        assert [r["n_removed"] for r in repeats.remove_repeats(together).collect()] == [0, 0]


def test_repeated_bytes(documents, empty, texts):
    found, seen = by_id(suffixes.remove_repeated_bytes(documents)), set()
    for i, t in texts:
        raw, gone = (t or "").encode(), set()
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone |= set(range(k, k + 100))
            seen.add(raw[k : k + 100])
        assert bytes(found[i]["kept"]) == bytes(b for k, b in enumerate(raw) if k not in gone)
        assert found[i]["n_spans"] == sum(k - 1 not in gone for k in gone)
    assert suffixes.remove_repeated_bytes(empty).count() == 0


def test_near_duplicates(documents, empty, texts):
    sets = {}
    for i, t in texts:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = by_id(jaccard_join.near_duplicates(documents))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_texts_with_like_short_hashes_are_not_near(spark):
    # words whose hashes agree in their upper 39 bits
    pairs = [("n860500", "n100967"), ("n315391", "n2927094")]
    apart = [t for pair in pairs for t in pair]
    both = " ".join(["n860500"] * 5 + ["n100967"] * 5)
    found = by_id(jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate([*apart, both, both])), "doc_id long, text string")))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {0: (1, 0), 1: (1, 1), 2: (1, 2), 3: (1, 3), 4: (6, 4), 5: (6, 4)}


def test_each_set_is_listed_under_a_fifth_of_its_elements():
    elements = np.arange(102, dtype="<u8").view("u1").reshape(-1, 8)[:, : jaccard_join.WIDTH].tobytes()
    batch = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([500]), pa.array([elements])], ["doc_id", "n", "elements"])
    assert sum(b.num_rows for b in jaccard_join._keys(iter([batch]))) == 101


def test_near_copies_in_lists_that_are_divided(spark):
    common = [f"w{k}" for k in range(60)]  # words made up for the test
    near = [" ".join([*common, f"end{i}"]) for i in range(2 * jaccard_join.LONG)]
    apart = [" ".join([*common[:30], *(f"x{i}n{k}" for k in range(30))]) for i in range(2 * jaccard_join.LONG)]
    found = by_id(jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate([*near, *apart])), "doc_id long, text string")))
    assert {i: r["component_id"] for i, r in found.items()} == {i: 0 if i < len(near) else i for i in range(len(near) + len(apart))}


def test_long_lists_are_divided_only_if_many_pairs_are_left(spark, monkeypatch):
    def refuse(batches):
        for batch in batches:
            assert not batch.num_rows
            yield from ()

    monkeypatch.setattr(jaccard_join, "_divided", refuse)
    common = [f"w{k}" for k in range(60)]  # words made up for the test
    near = [" ".join([*common, f"end{i}"]) for i in range(4 * jaccard_join.LONG)]
    found = by_id(jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(near)), "doc_id long, text string")))
    assert {r["component_id"] for r in found.values()} == {0}


def test_near_copies_among_texts_of_common_phrases(spark):
    phrases = [" ".join(f"p{i}w{k}" for k in range(30)) for i in range(10)]  # words made up for the test
    told = [" ".join(chosen) for chosen in itertools.combinations(phrases, 4)]
    rows = [*enumerate(told), *((i + len(told), f"{t} end{i}") for i, t in enumerate(told))]
    found = by_id(jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["component_id"] for i, r in found.items()} == {i: i % len(told) for i, _ in rows}


def test_packing(documents, empty, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack(tokens.token_pieces(documents, path, 256), 256).collect()
    for i, t in texts:
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = [x for r in mine for x in memoryview(bytes(r["ids"])).cast("I")]
        assert ids == [*library.encode(t or "", add_special_tokens=False).ids, 0]
        assert all(r["length"] == 256 for r in mine[1:])
    for s in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == s), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 256
    assert len({r["sequence_id"] for r in rows}) <= math.ceil(sum(r["length"] for r in rows) / 256) + 1
    assert packing.pack(tokens.token_pieces(empty, path, 256), 256).count() == 0


def test_long_white_space_is_encoded_like_any_other():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, mine = Tokenizer.from_file(path), tokens.ByteEncoder(path)
    for text in (" " * 1_000_000, f"a {' ' * 400_000}b<|endoftext|> c", "x" + "\n \t" * 9_000 + "\nend", " " * 10_000 + "\x1f1" + "\u3000" * 10_000 + " !"):
        assert list(memoryview(mine(text)).cast("I")) == library.encode(text, add_special_tokens=False).ids


def test_word_encoding(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, found = Tokenizer.from_file(path), by_id(bpe.round_trip(documents, path))
    for i, t in texts:
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert found[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def plain_signature(text):
    """Two least numbered runs of three words in each of 64 slots, hashed in the order of the text."""
    def mixed(*values, bits=64):
        seed = 42
        for v in values:
            seed = xxhash.xxh64_intdigest(v if isinstance(v, bytes) else (v % 2**bits).to_bytes(bits // 8, "little"), seed)
        return seed - (seed >> 63 << 64)

    w = [mixed(x.encode()) for x in words(text)]
    runs = [mixed(*w[i : i + 3]) for i in range(max(len(w) - 2, min(len(w), 1)))]
    width, slots, seen = math.ceil(math.log2(len(w) + 2)), {}, {}
    for i, r in enumerate(runs):
        seen[r] = seen.get(r, -1) + 1
        seed = xxhash.xxh64_intdigest(seen[r].to_bytes(4, "little"), mixed(r) % 2**64)
        least = (seed - (seed >> 63 << 64)) >> width << width
        slots.setdefault(least >> 58, []).append((least, i))
    pairs = {s: sorted(i for _, i in sorted(found)[:2]) for s, found in slots.items()}
    return {(s + 32) * 65536 + mixed(*(runs[i] for i in pair)) % 65536 for s, pair in pairs.items()}


def plain_likeness(a, b):
    slots = {x >> 16 for x in a | b}
    return len(a & b) / len(slots) if slots else 1


def test_fingerprints_equal_a_plain_version(documents, texts, monkeypatch):
    monkeypatch.setattr(order_minhash, "RANGE_BYTES", 3000)  # several ranges
    found = by_id(order_minhash.fingerprints(documents))
    for (i, t), (_, after) in zip(texts, texts[1:] + texts[:1]):
        own, edited, following = (plain_signature(x or "") for x in (t, found[i]["edited"], after))
        assert (set(found[i]["signature"]), set(found[i]["edited_signature"])) == (own, edited)
        assert (found[i]["near_edited"], found[i]["near_next"]) == pytest.approx((plain_likeness(own, edited), plain_likeness(own, following)))


def test_fingerprints_of_odd_rows(spark):
    han = "".join(chr(0x4E00 + int(i)) for i in rng.integers(0, 3000, 400))  # made-up text without spaces
    rows = [(1, han), (2, "b " * 9), (2, "a " * 9), (None, "none " * 8), (None, None)]
    found = order_minhash.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    edited = {(r["doc_id"], r["edited"][:1]): r for r in found}
    assert len(found) == 5 and edited[1, han[0]]["near_edited"] > 0.4
    assert edited[1, han[0]]["edited"][300:] == "a " * 9 and edited[2, "a"]["edited"].endswith("b ") and edited[2, "b"]["edited"].endswith(han[:4])
    assert edited[None, "n"]["edited"] == ("none " * 8)[:30]
    alone = order_minhash.fingerprints(spark.createDataFrame(rows[:1], "doc_id long, text string")).first()
    assert alone["edited"] == han[:300] + han[:100] and alone["near_next"] == 1


def test_fingerprints(documents, empty, texts):
    found = by_id(order_minhash.fingerprints(documents))
    assert found[0]["signature"] == found[12]["signature"] and found[0]["signature"] != found[1]["signature"]
    for (i, t), (_, after) in zip(texts, texts[1:] + texts[:1]):
        t, after = t or "", after or ""
        assert found[i]["edited"] == t[: len(t) - len(t) // 4] + after[: len(t) // 4]
    assert found[12]["near_next"] == 1 and found[0]["near_edited"] > found[0]["near_next"]
    assert order_minhash.fingerprints(empty).count() == 0


def test_quality(documents, empty, texts):
    found = by_id(quality.judge(documents))
    for i, t in texts:
        w = words(t)
        runs = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        twice = {k + j for k, x in enumerate(runs) if runs.count(x) > 1 for j in range(3)} if len(w) < 1000 else None
        assert found[i]["n_words"] == len(w) and (twice is None or found[i]["n_repeat_words"] == len(twice))
        assert found[i]["kept"] is False or len(w) >= 50
    assert quality.judge(empty).count() == 0


def test_language_model(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(["a b a b c", "a b", "b c c", None] * 3)], "doc_id long, text string")
    model = language_model.learn(rows)
    assert (model.tokens, model.words) == (42, 4)
    after_a = by_id(language_model.score(spark.createDataFrame([(i, t) for i, t in enumerate(["", "a", "b", "c", "unseen"])], "doc_id long, text string"), model))
    start = by_id(language_model.score(spark.createDataFrame([(0, "")], "doc_id long, text string"), model))
    assert start[0]["score"] == after_a[0]["score"] and all(r["score"] < 0 for r in after_a.values())
    assert after_a[1]["score"] > after_a[4]["score"] and after_a[4]["n_known"] == 1


def test_language_model_of_three_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 100)  # several files
    learnt = [" ".join(rng.choice(list("abcdefghij"), rng.integers(0, 9), p=np.arange(10, 0, -1) / 55)) for _ in range(150)]
    grams = [{}, {}, {}]  # counts by context and word, for none, one and two words before
    for w in (["<", *t.split(), ">"] for t in learnt):
        for k in range(1, len(w)):
            for n in (1, 2) if k > 1 else (1,):
                seen = grams[n].setdefault(tuple(w[k - n : k]), {}).setdefault(w[k], [])
                seen.append(len(seen) if n == 2 or k == 1 else w[k - 2])
            grams[0].setdefault((), {}).setdefault(w[k], []).append(w[k - 1])
    counts = [{c: {w: len(x) if n == 2 or c == ("<",) else len(set(x)) for w, x in f.items()} for c, f in g.items()} for n, g in enumerate(grams)]
    cuts = [language_model.discounts(*(sum(x == i for f in g.values() for x in f.values()) for i in range(1, 5))) for g in counts]

    def chance(context, word):
        n = len(context)
        lower = chance(context[1:], word) if n else 1 / (len(counts[0][()]) + 1)
        f = counts[n].get(context)
        if not f:
            return lower
        return (max(f.get(word, 0) - cuts[n][min(f.get(word, 0), 3)], 0) + sum(cuts[n][min(x, 3)] for x in f.values()) * lower) / sum(f.values())

    rows = spark.createDataFrame(list(enumerate(learnt)), "doc_id long, text string")
    judged = [*learnt[:20], "a b z a", "j j j i i", ""]
    found = by_id(language_model.score(spark.createDataFrame(list(enumerate(judged)), "doc_id long, text string"), language_model.learn(rows)))
    for i, t in enumerate(judged):
        w = ["<", *t.split(), ">"]
        assert found[i]["score"] == pytest.approx(sum(math.log10(chance(tuple(w[max(0, k - 2) : k]), w[k])) for k in range(1, len(w))))


def test_shards(documents, empty):
    rows = sharding.balanced_shards(documents, 4).collect()
    for s in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    assert len(rows) == documents.count() and sharding.balanced_shards(empty, 4).count() == 0


def test_archives(spark):
    html = ["<p>é</p>", None, "", "<p>é</p>", "x" * 2_500_000, "\r\n\r\nWARC/1.1\r\n"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i}", h, "clash") for i, h in enumerate(html)], "page_id long, url string, html string, payload string")
    chunks = warc.read_archives(warc.write_archives(pages, storage.scratch_path(spark, "warc-test"))).collect()
    last = {r["page_id"]: r for r in chunks if r["is_last"]}
    assert {i: r["refers_to"] for i, r in last.items()} == {0: None, 1: None, 2: 1, 3: 0, 4: None, 5: None}
    for i in (0, 1, 4, 5):
        data = b"".join(bytes(r["data"]) for r in sorted((r for r in chunks if r["page_id"] == i), key=lambda r: r["chunk"]))
        assert data == (html[i] or "").encode()
