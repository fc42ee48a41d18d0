"""Language identification on sentences made up for the tests."""

import numpy as np
import pytest

from custrisk.llm import language_id

WORDS = {
    "en": "the of and to in that is was with for it on as be at by this have from which were their",
    "nl": "de het een en van dat niet zijn met voor ook maar wordt naar door nog werd hebben deze geen",
    "es": "el la de que y en los del las por con una para es al como más pero sus este entre cuando",
    "pt": "o a de que e do da em um para com não uma os no se na por mais as dos como mas foi ao",
    "ja": "これ は それ の あれ を です ます した から まで より ない ある いる",
    "odd-label": "зе оф анд ту ин зат из воз виз фор ит он аз би эт бай",
}
SCHEMA = "doc_id long, text string, lang string, label string, features string, pair string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    made = []
    for lang, words in WORDS.items():
        made += [(" ".join(rng.choice(words.split(), int(rng.integers(5, 60)))), lang) for _ in range(60)]
    return [(i, text, lang, "a", "b", "c") for i, (text, lang) in enumerate(made)]


def test_held_out_texts_are_told_apart(spark, rows):
    odd = [(-1, None, "en", *"abc"), (-2, "", "en", *"abc"), (-3, "12 34 !?", "es", *"abc"), (-4, "the of and " * 200_000, None, *"abc"), (None, "the cat was in the house", None, *"abc")]
    learnt = spark.createDataFrame([r for r in rows if r[0] % 4] + odd, SCHEMA)
    classifier = language_id.learn(learnt)
    assert sorted(map(sorted, classifier.families)) == [["en", "nl"], ["es", "pt"], ["ja"], ["odd-label"]]
    judged = spark.createDataFrame([r for r in rows if r[0] % 4 == 0] * 2 + odd, SCHEMA)
    found = [tuple(r) for r in language_id.identify(judged, classifier).collect()]
    assert len(found) == judged.count() and all(0 <= score <= 1 for _, _, score in found)
    named = {i: lang for i, lang, _ in found}
    assert [named[i] for i in (-1, -2, -3, -4, None)] == ["und", "und", "und", "en", "en"]
    held_out = [named[i] == lang for i, _, lang, *_ in rows if i % 4 == 0]
    assert sum(held_out) / len(held_out) > 0.97
    assert len({x for x in found if x[0] == rows[0][0]}) == 1


def test_one_language_and_none(spark, rows):
    texts = spark.createDataFrame(rows, SCHEMA)
    only = language_id.learn(texts.where("lang = 'en'"))
    assert {r["lang_pred"] for r in language_id.identify(texts, only).collect()} == {"en"}
    nothing = language_id.learn(texts.limit(0))
    assert nothing is None
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify(texts, nothing).collect()} == {("und", 0.0)}
    assert language_id.identify(texts.limit(0), only).count() == 0


def test_a_text_is_described_as_a_whole(monkeypatch):
    import pyarrow as pa

    texts = pa.array(["The cat, the DOG!", None, "é" * 40 + " end", "x", "7"])
    whole = language_id.describe(texts)
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 7)
    assert np.allclose(language_id.describe(texts), whole)
    for i, text in enumerate([" the cat the dog ", "", f" {'é' * 40} end ", " x ", ""]):
        data, grams = text.encode(), {}
        for size in (2, 3, 4):
            for k in range(len(data) - size + 1):
                gram = (int.from_bytes(data[k : k + size], "little") + size) * 0x9E3779B1 % 2**32 >> 32 - language_id.BITS
                grams[gram] = grams.get(gram, 0) + 1
        assert {k: pytest.approx((n / sum(grams.values())) ** 0.5) for k, n in grams.items()} == {int(k): whole[i, k] for k in np.flatnonzero(whole[i])}
