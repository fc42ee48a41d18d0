"""Byte-level BPE token ids for whole texts, cut into pieces of bounded length."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: How the byte-level BPE family splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space too long for the pattern's engine, which keeps a place for each character of it.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next free one from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteEncoder:
    """The ids that the tokenizers library gives for a byte-level BPE file without normaliser, several times as fast."""

    def __init__(self, path: str):
        with open(path) as file:
            spec = json.load(file)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.bpe = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)

    def __call__(self, text: str) -> bytes:
        ids, start = array("I"), 0
        for run in LONG_SPACE.finditer(text):
            # By the pattern a run is one piece, but its last character goes with what follows.
            end = run.end() - (run.end() < len(text))
            ids.extend(self._encode(text[start : run.start()]))
            ids.extend(self.bpe._encode_single_piece(text[run.start() : end]))
            start = end
        ids.extend(self._encode(text[start:]))
        return ids.tobytes()

    def _encode(self, text: str) -> list[int]:
        if any(x in text for x in self.special):
            return self.bpe.encode(text, allowed_special="all")
        return self.bpe.encode_ordinary(text)


_ENCODERS: dict[str, ByteEncoder] = {}  # of this worker


def token_pieces(documents: DataFrame, tokenizer: str, longest: int, end_id: int = 0) -> DataFrame:
    """Each text's ids and an end id, cut into pieces: doc_id, piece, start, length, ids (little-endian unsigned 32-bit).

    Only a document of more than ``longest`` ids is cut; its first piece takes what
    doesn't fill a whole one. NULL text is empty: one piece with the end id.
    ``tokenizer`` is a path that every worker can read.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.setdefault(tokenizer, None) or ByteEncoder(tokenizer)
        _ENCODERS[tokenizer] = encoder
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            rows, held = [], 0
            for i, text in enumerate(batch.column("text")):
                ids = encoder(text.as_py() or "") + end
                n = len(ids) // 4
                first = n if n <= longest else n % longest or longest
                for piece, start in enumerate([0, *range(first, n, longest)]):
                    stop = first if not piece else start + longest
                    rows.append((i, piece, start, stop - start, ids[4 * start : 4 * stop]))
                held += len(ids)
                if held > 1 << 23 or i == batch.num_rows - 1:
                    at, *columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(at)), *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary())))],
                        ["doc_id", "piece", "start", "length", "ids"],
                    )
                    rows, held = [], 0

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, piece int, start long, length long, ids binary")
