"""Language identification in two steps: the family first, then the language within it.

Languages of one family share much of their spelling, so what tells Germanic from Romance
texts says little about Spanish against Portuguese. One classifier picks the family; for every
two languages of a family, a linear support vector machine of their own separates them, and the
language that wins most of its pairs is the answer.

A text is described by how often each of its strings of two to four bytes occurs, so a
description has one size for texts of any length, and all of the text counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custrisk.llm.words import text_bytes
from custrisk.sources import storage

BITS = 12
BLOCK_BYTES, BLOCK_TEXTS = 1 << 20, 256
#: About as many labelled texts of each language are learnt from; a language with fewer gives all.
SAMPLE_TEXTS = 1000
UNKNOWN = "und"
PASSES = 20
#: Families of languages, by ISO 639-1 code; any other label is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "an ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd gv",
    "uralic": "et fi hu se",
    "turkic": "az kk ky tk tr tt ug uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "malayo-polynesian": "id jv mg mi ms su tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def describe(texts: pa.Array) -> np.ndarray:
    """One row of unit length for each text: the square roots of the shares of its hashed strings of letters; zeros without letters."""
    lowered = pa.compute.utf8_lower(pa.compute.fill_null(texts, ""))
    letters = pa.compute.replace_substring_regex(lowered, r"[^\p{L}\p{M}]+", " ")
    letters = pa.compute.utf8_trim(letters, " ")
    data, begins = text_bytes(pa.compute.binary_join_element_wise(" ", letters, " ", ""))
    counts = np.zeros(len(texts) << BITS, np.float32)
    for start in range(0, len(data), BLOCK_BYTES):
        block = data[start : start + BLOCK_BYTES + 3].astype(np.uint32)
        for size in (2, 3, 4):
            n = min(BLOCK_BYTES, len(block) - size + 1)
            if n <= 0:
                continue
            place = np.arange(start, start + n)
            text = np.searchsorted(begins, place, "right") - 1
            gram = sum(block[k : k + n] << np.uint32(8 * k) for k in range(size)) + np.uint32(size)
            slot = (text << BITS) + ((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
            first = text[0] << BITS
            found = np.bincount(slot[place + size <= begins[text + 1]] - first)
            counts[first : first + len(found)] += found
    counts = counts.reshape(len(texts), 1 << BITS)
    counts[~np.asarray(pa.compute.match_substring_regex(letters, r"\p{L}"))] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@dataclass
class Classifier:
    """Weights of one linear model a row: first a row for each family, then one for each two languages of a family."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, described: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each row, and how sure it is: the family's probability times the mean one of the language's pairs."""
        margins = described @ self.weights.T + self.offsets
        n = len(self.families)
        odds = np.exp(margins[:, :n] - margins[:, :n].max(axis=1, keepdims=True))
        family, sure = odds.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)
        wins = 1 / (1 + np.exp(np.clip(-2 * margins[:, n:], -50, 50)))
        names = np.empty(len(described), object)
        for f, languages in enumerate(self.families):
            rows = np.flatnonzero(family == f)
            votes, chances = (np.zeros((len(rows), len(languages))) for _ in range(2))
            for k, pair in enumerate(self.pairs):
                if pair[0] in languages:
                    a, b = map(languages.index, pair)
                    won = wins[rows, k]
                    votes[:, a] += won >= 0.5
                    votes[:, b] += won < 0.5
                    chances[:, a] += won
                    chances[:, b] += 1 - won
            best = (votes + chances / (len(languages) + 1)).argmax(axis=1)
            names[rows] = np.array(languages, object)[best]
            if len(languages) > 1:
                sure[rows] *= chances[np.arange(len(rows)), best] / (len(languages) - 1)
        return names.tolist(), sure


def _described(texts: DataFrame) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_TEXTS):
                part = batch.slice(start, BLOCK_TEXTS)
                values = describe(part.column("text"))
                filled = pa.array(values.any(axis=1))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), 1 << BITS).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([part.column("lang"), lists], ["lang", "shares"]).filter(filled)

    return texts.select("lang", "text").mapInArrow(work, "lang string, shares array<float>")


def separate(rows: np.ndarray, first: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights and offset of the support vector machine (squared hinge loss) between the rows marked ``first`` and the others.

    Dual coordinate descent: each pass solves for one row after another, in a new order.
    """
    rows = np.column_stack([rows, np.ones(len(rows), np.float32)])
    sign, alpha, weights = np.where(first, 1.0, -1.0), np.zeros(len(rows)), np.zeros(rows.shape[1], np.float32)
    curve, order = (rows * rows).sum(axis=1) + 0.5 / cost, np.random.default_rng(1)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            slope = sign[i] * (rows[i] @ weights) - 1 + alpha[i] * 0.5 / cost
            now = max(alpha[i] - slope / curve[i], 0.0)
            if now != alpha[i]:
                weights += np.float32((now - alpha[i]) * sign[i]) * rows[i]
                alpha[i] = now
    return weights


def _fit_pairs(sample: DataFrame, pairs: list[tuple[str, str]]) -> np.ndarray:
    """Weights and offset for each pair; a task holds the sampled texts of two languages."""
    number = {lang: [k for k, pair in enumerate(pairs) if lang in pair] for lang in {x for pair in pairs for x in pair}}
    mine = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for item in number.items() for x in item])[F.col("lang")]

    def fit(key: tuple, rows: pa.Table) -> pa.Table:
        pair = key[0].as_py()
        shares = rows["shares"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        first = np.array([lang == pairs[pair][0] for lang in rows["lang"].to_pylist()])
        return pa.table({"pair": pa.array([pair], pa.int32()), "weights": pa.array([separate(shares, first)], pa.list_(pa.float32()))})

    shared = sample.select("lang", "shares", F.explode(mine).alias("pair"))
    found = {r["pair"]: r["weights"] for r in shared.groupBy("pair").applyInArrow(fit, "pair int, weights array<float>").collect()}
    return np.array([found[k] for k in range(len(pairs))])


def learn(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Classifier | None:
    """Fit the classifier on rows with ``text`` and ``lang``; rows without either are left out. None if no text is left.

    About ``sample_texts`` texts of each language are used, picked by a hash of the row, so the
    fit costs the same however large the table is. Weights, one for each description slot and
    each two related languages, are all that reaches the driver.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}  # one row a language
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_texts / n))])[F.col("lang")]
    picked = labelled.where(F.pmod(F.xxhash64(F.lit(12), *sorted(set(labelled.columns) & {"doc_id", "text"})), F.lit(1 << 20)) < share * (1 << 20))
    sample = storage.cut_lineage(_described(picked))
    known = sorted(r[0] for r in sample.select("lang").distinct().collect())
    if not known:
        return None
    by_family: dict[str, list[str]] = {}
    for lang in known:
        by_family.setdefault(FAMILY_OF.get(lang.lower(), f"only {lang}"), []).append(lang)
    families = list(by_family.values())
    pairs = [pair for languages in families for pair in combinations(languages, 2)]
    weights = np.zeros((1, (1 << BITS) + 1))
    if len(families) > 1:
        number = F.create_map(*[F.lit(x) for f, languages in enumerate(families) for lang in languages for x in (lang, float(f))])[F.col("lang")]
        rows = sample.select(array_to_vector("shares").alias("features"), number.alias("label"))
        fitted = LogisticRegression(family="multinomial", regParam=1e-4, standardization=False, maxIter=PASSES).fit(rows)
        weights = np.column_stack([fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()])
    if pairs:
        weights = np.concatenate([weights, _fit_pairs(sample, pairs)])
    return Classifier(families, pairs, weights[:, :-1].astype(np.float32), weights[:, -1])


def identify(documents: DataFrame, classifier: Classifier | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every text; ``und`` with score 0 where no letter tells, or nothing was learnt.

    Reads doc_id and text only, each row by itself: repeated rows get the same answer each time,
    and an empty table gives an empty result.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_TEXTS):
                part = batch.slice(start, BLOCK_TEXTS)
                names, sure = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
                if classifier:
                    described = describe(part.column("text"))
                    filled = described.any(axis=1)
                    names, sure = classifier.predict(described)
                    names = [name if ok else UNKNOWN for name, ok in zip(names, filled)]
                    sure = np.where(filled, sure, 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(sure, pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, lang_pred string, score double")
