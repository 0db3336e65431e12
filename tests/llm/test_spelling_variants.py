import random
from collections import Counter

import numpy as np
import pytest

from lanewise.llm import spelling_variants as variants


def edits(word, alphabet):
    for i in range(len(word) + 1):
        for c in alphabet:
            yield word[:i] + c + word[i:]
            yield word[:i] + c + word[i + 1 :] if i < len(word) else word
        yield word[:i] + word[i + 1 :]


def by_hand(words):
    alphabet, forms, rows = sorted(set("".join(words))), {}, {}
    for word, n in words.items():
        near = {w for w in edits(word, alphabet) if w in words and w != word}
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 2 * n else None
        rows[word] = [forms[word], n, len(near), words[best] if forms[word] else None]
    for word, (form, *rest) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        yield word, form, root, *rest


def made_up_words(n, seed=7):
    """Words of few letters, so that many are near each other, some long ones, and chains of forms."""
    rng = random.Random(seed)
    words = {"".join(rng.choice("aabcdeéÿ×") for _ in range(rng.randrange(5, 9))): rng.randrange(3, 40) for _ in range(n)}
    chain = "abcabcabcabcabc"
    return words | {chain[:i]: 3 * 2 ** (i - 5) for i in range(5, 15)} | {"x" * 3000: 5, "x" * 2999 + "y": 50, "x" * 3001: 5}


@pytest.mark.parametrize("per_cell, sample", [(variants.WORDS_PER_CELL, variants.SAMPLE), (100, 200)])
def test_variants_equal_a_search_by_edits(spark, monkeypatch, per_cell, sample):
    monkeypatch.setattr(variants, "WORDS_PER_CELL", per_cell)
    monkeypatch.setattr(variants, "SAMPLE", sample)
    words = made_up_words(3000)
    found = variants.group_variants(spark.createDataFrame([*words.items()], "word string, n long")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(by_hand(words), key=str)


def test_counting(spark, monkeypatch):
    monkeypatch.setattr(variants, "COUNTED_AT_ONCE", 2)
    texts = ["Straße straße STRAßE, eleven Eleven11eleven", None, "", "ÉCOLE École école", "tiny tiny tiny", "eleven퟿"] + ["twice"] * 2
    found = variants.count_words(spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n long"))
    assert Counter({r.word: r.n for r in found.collect()}) == {"straße": 3, "eleven": 4}


def test_no_words(spark):
    assert variants.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_one_letter_apart():
    pairs = [("abcde", "abcdf", True), ("abcde", "abcde", False), ("abcde", "bacde", False), ("abcde", "abcdee", True), ("abcde", "xabcde", True), ("abcde", "abxcde", True), ("abcde", "axbcdx", False)]
    for short, long, near in pairs:
        assert variants.one_letter_apart(variants.letters([short]), variants.letters([long])) == np.array([near])
