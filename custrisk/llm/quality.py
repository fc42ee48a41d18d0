"""Text quality by weak supervision: rules vote or abstain, and a fitted model weighs the votes.

No single rule rejects a document. Expectation-maximisation over the vote
patterns estimates how often each rule votes what for good and for bad texts, and
the posterior probability of being good decides. Everything that touches texts is
a column expression; the driver sees counts of vote patterns only, of which there
are at most 3 ** rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custrisk.sources import storage

#: Java's pattern for what separates words: the space and U+0009 to U+000D.
SPACE = " \\x09-\\x0D"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ROUNDS = 100

#: Rule name: (votes bad when, votes good when), over the measures of ``measure``.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    "word_length": ("word_chars < 3 * n_words or word_chars > 8 * n_words", "word_chars between 4 * n_words and 7 * n_words"),
    "line_ends": ("n_ended_lines < 0.3 * n_lines", "n_ended_lines >= 0.8 * n_lines"),
    "repeated_lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines <= 0.05 * n_lines"),
    "repeated_words": ("n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.1 * n_words"),
    "capitals": ("n_capitals > 0.3 * word_chars", "n_capitals <= 0.1 * word_chars"),
}


def _count_of(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def measure(documents: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules read, over whole texts; NULL text has no words.

    n_repeat_words: a word counts once if it lies in a window of three words found
    at least twice in its text. Windows are sorted by hash with their position in
    the low bits, so equal windows are neighbours.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    split = documents.select(
        "doc_id",
        F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "").alias("words"),
        lines.alias("lines"),
        F.char_length(F.translate(text, " \t\n\x0b\f\r", "")).alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        _count_of(text, CAPITALS).alias("n_capitals"),
    )
    counted = split.select(
        "doc_id", "word_chars", "n_symbols", "n_capitals",
        F.size("words").alias("n_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.filter("lines", lambda x: x.rlike(f"[.!?\"»”…][{SPACE}]*$"))).alias("n_ended_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    bits = F.expr("int(ceil(log2(n_words + 1)))")
    windows = counted.withColumn("bits", bits).withColumn(
        "windows",
        F.expr(
            "sort_array(transform(slice(hashes, 1, greatest(n_words - 2, 0)), (h, i) -> "
            "shiftleft(xxhash64(h, get(hashes, i + 1), get(hashes, i + 2)), bits) | i))"
        ),
    )
    repeated = windows.withColumn(
        "starts",
        F.expr(
            "sort_array(transform(filter(windows, (x, i) -> "
            "coalesce(shiftright(x, bits) = shiftright(get(windows, i - 1), bits), false) or "
            "coalesce(shiftright(x, bits) = shiftright(get(windows, i + 1), bits), false)), "
            "x -> x & (shiftleft(1L, bits) - 1)))"
        ),
    )
    covered = "aggregate(transform(starts, (p, i) -> least(3L, coalesce(get(starts, i + 1) - p, 3L))), 0L, (a, x) -> a + x)"
    return repeated.select(
        "doc_id",
        *(F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")),
        F.expr(covered).alias("n_repeat_words"),
        *(F.col(c).cast("long") for c in ("n_capitals", "n_lines", "n_ended_lines")),
    )


def votes(measured: DataFrame) -> DataFrame:
    """Add a column for each rule: -1 for bad, 1 for good, 0 for no vote. A text without words gets no votes."""
    return measured.withColumns({
        f"vote_{k}": F.when(F.col("n_words") == 0, 0).when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0) for k, (bad, good) in RULES.items()
    })


def fit(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """Log odds of a good text, and for each rule the log odds that each of its votes adds.

    patterns: distinct vote patterns and their counts. Starts from the majority of
    the votes, with a veto's weight on bad ones, and ends when nothing moves.
    """
    total = sum(n for _, n in patterns)
    if not total:
        return 0.0, [dict.fromkeys((-1, 0, 1), 0.0) for _ in RULES]
    good = [1 / (1 + math.exp(-sum(v if v > 0 else 3 * v for v in p))) for p, _ in patterns]
    prior, weights = 0.0, []
    for _ in range(ROUNDS):
        mass = sum(g * n for g, (_, n) in zip(good, patterns))
        prior = math.log((mass + 1) / (total - mass + 1))
        weights = []
        for j in range(len(RULES)):
            by = {v: [0.1, 0.1] for v in (-1, 0, 1)}
            for g, (p, n) in zip(good, patterns):
                by[p[j]][0] += g * n
                by[p[j]][1] += (1 - g) * n
            weights.append({v: math.log(a / (mass + 0.3)) - math.log(b / (total - mass + 0.3)) for v, (a, b) in by.items()})
        score = [prior + sum(w[v] for w, v in zip(weights, p)) for p, _ in patterns]
        now = [1 / (1 + math.exp(-max(-500.0, min(500.0, s)))) for s in score]
        moved, good = max(abs(a - b) for a, b in zip(good, now)), now
        if moved < 1e-6:
            break
    return prior, weights


def judge(documents: DataFrame) -> DataFrame:
    """Measures, votes, ``base_failed``, ``quality`` (posterior probability of a good text) and ``kept``.

    Reads doc_id and text only. Repeated rows are judged each; an empty table gives
    an empty result. Texts of under 50 words, or with more than half of their words
    in repeated windows, fail outright (``base_failed``) and don't take part in the fit.
    """
    measured = storage.cut_lineage(measure(documents))  # read twice; also keeps filters from being pushed into the array expressions
    voted = votes(measured).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    names = [f"vote_{k}" for k in RULES]
    found = voted.where("not base_failed").groupBy(*names).count().collect()
    prior, weights = fit([(tuple(r[:-1]), r[-1]) for r in found])
    odds = F.lit(prior)
    for name, weight in zip(names, weights):
        odds = odds + F.when(F.col(name) < 0, weight[-1]).when(F.col(name) > 0, weight[1]).otherwise(weight[0])
    scored = voted.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
