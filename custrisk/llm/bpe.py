"""Exact byte-pair encoding of words by dynamic programming over prefixes, and decoding.

For every prefix of a word just one token can come last in its encoding. An
automaton finds the tokens that end at each place, and a test on pairs tells which
of them may follow the last token of the prefix before it. Following these last
tokens back from the word's end gives the ids that merging pairs in order gives.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from custrisk.llm.tokens import byte_letters

END = "</w>"
MARK = "\n"  # no letter of a byte-level vocabulary
CACHED = 400_000  # about 80 MB
#: How the vocabulary's tokenizer splits text; white space is dropped.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
NOT_SPACE = regex.compile(r"[^\s]+")
CONTROLS = regex.compile("[\x1c-\x1f]")  # white space to str.split, not to the tokenizer


class WordEncoder(dict):
    """Ids, as little-endian bytes, of a run of text without white space; remembers runs and forgets all when full."""

    def __init__(self, path: str):
        super().__init__()
        with open(path) as file:
            spec = json.load(file)
        vocab, self.special = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        self.letters = {b: c for c, b in byte_letters().items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.merges: dict[tuple[int, int], int] = {}  # pair -> rank
        self.made: dict[int, tuple[int, int, int]] = {}  # token -> rank, left, right
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self.merges[left, right] = rank
            self.made.setdefault(whole, (rank, left, right))
        self.pairs: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.lengths, self.ends = {}, ahocorasick.Automaton()
        for text, i in vocab.items():
            rank, left, right = self.made.get(i, (0, -1, -1))
            if left < 0 or self.stay(left, right, rank):  # else merging never makes it
                length = len(text) - (len(END) if text.endswith(END) and text != END else 0)
                self.lengths[i] = length
                self.ends.add_word(text[:length] + MARK * (length < len(text)), (i, length))
        self.ends.make_automaton()

    def stay(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether two neighbouring tokens are never joined across their border before the merge ``until``.

        Undoes the later of the two tokens' merges, again and again: at each step the
        two that then stood at the border must not merge before that undone merge.
        """
        a, b, limit = left, right, until
        while True:
            rank = self.merges.get((a, b))
            if rank is not None and rank < limit:
                return False
            made_a, made_b = self.made.get(a), self.made.get(b)
            if made_a and (not made_b or made_a[0] > made_b[0]):
                limit, a = made_a[0], made_a[2]
            elif made_b:  # the left of two equal merges goes first
                limit, b = made_b[0] + 0.5, made_b[1]
            else:
                return True

    def word(self, text: str) -> bytes:
        """Ids of one word, given in the vocabulary's letters."""
        if found := self.pieces.get(text):
            return found
        n, pairs = len(text), self.pairs
        last = [-1] * (n + 1)
        for end, (token, length) in self.ends.iter(text + MARK):
            if end == n - 1:
                continue  # the last letter only counts together with the word's end
            stop = end + 1 if end < n else n
            if last[stop] >= 0:
                continue
            if stop > length:
                if (before := last[stop - length]) < 0:
                    continue
                key = before << 20 | token
                if (ok := pairs.get(key)) is None:
                    if len(pairs) > 4 * CACHED:
                        pairs.clear()
                    ok = pairs[key] = self.stay(before, token)
                if not ok:
                    continue
            last[stop] = token
        ids = []
        while n:
            ids.append(last[n])
            n -= self.lengths[last[n]]
        ids.reverse()
        if len(self.pieces) >= CACHED:
            self.pieces.clear()
        self.pieces[text] = found = array("I", ids).tobytes()
        return found

    def __missing__(self, run: str) -> bytes:
        found = []
        for part in self.cut.split(run) if "<|" in run else (run,):
            if part in self.special:
                found.append(array("I", [self.special[part]]).tobytes())
                continue
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in (plain,) if plain.isascii() and plain.isalpha() else SPLIT.findall(plain):
                found.append(self.word(word if word.isascii() and word.isprintable() else "".join(map(self.letters.__getitem__, word.encode()))))
        if len(self) >= CACHED:
            self.clear()
        self[run] = ids = b"".join(found)
        return ids

    def encode(self, text: str) -> bytes:
        runs = NOT_SPACE.findall(text) if CONTROLS.search(text) else text.split()
        return b"".join(map(self.__getitem__, runs))

    def decode(self, ids: bytes) -> str:
        """The tokens' texts with a space between them, as the vocabulary, which names no decoder, asks for."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


_ENCODERS: dict[str, WordEncoder] = {}  # of this worker


def _over_texts(rows: DataFrame, tokenizer: str, schema: str, work) -> DataFrame:
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(tokenizer) or _ENCODERS.setdefault(tokenizer, WordEncoder(tokenizer))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                done = [work(encoder, x.as_py()) for x in part.column(1)]
                columns = [pa.array([d[k] for d in done]) for k in done[0]]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", *done[0]])

    return rows.mapInArrow(run, f"doc_id {kind}, {schema}")


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit) of each whole text; NULL text is empty. Repeated rows are encoded each."""
    return _over_texts(documents.select("doc_id", "text"), tokenizer, "ids binary", lambda e, x: {"ids": e.encode(x or "")})


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and text of encoded ids, special tokens included; NULL ids give an empty text."""
    return _over_texts(encoded.select("doc_id", "ids"), tokenizer, "text string", lambda e, x: {"text": e.decode(x or b"")})


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode in one pass and keep digests: doc_id, n_tokens, ids_sha256, decoded_sha256."""

    def both(encoder: WordEncoder, text: str | None) -> dict:
        ids = encoder.encode(text or "")
        return {
            "n_tokens": len(ids) // 4,
            "ids_sha256": hashlib.sha256(ids).hexdigest(),
            "decoded_sha256": hashlib.sha256(encoder.decode(ids).encode()).hexdigest(),
        }

    return _over_texts(documents.select("doc_id", "text"), tokenizer, "n_tokens long, ids_sha256 string, decoded_sha256 string", both)
