"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from casetrail.llm.spelling import one_edit_pairs, spelling_variants


def is_near(one, other):
    """Whether one inserted, deleted or replaced character turns ``one`` into ``other``."""
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other, strict=True)) == 1
    short, long = sorted((one, other), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_pairs_of_sorted_files_equal_all_pairs():
    rng = random.Random(2)
    for trial in range(150):
        letters = b"ab" + b"cde" * (trial % 2)
        files = [sorted({bytes(rng.choices(letters, k=rng.randrange(1, 7))) for _ in range(25)}) for _ in range(3)]
        words, owner = [w for f in files for w in f], np.repeat(range(3), list(map(len, files)))
        one, other = one_edit_pairs(words, owner)
        expected = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words))
                    if owner[i] == owner[j] and is_near(words[i], words[j])]
        assert sorted(zip(one.tolist(), other.tolist(), strict=True)) == expected


@pytest.fixture(scope="module")
def texts():
    """Invented words of few letters, some very frequent, so that variants, ties and chains of forms come up."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abéÀ", k=rng.randint(2, 7))) for _ in range(500)]
    found = [" ".join(w if rng.random() < 0.9 else w.upper() for w in rng.choices(vocabulary, k=60)) for _ in range(40)]
    chain = "aaaabbbb " * 2 + "aaaabbba " * 30 + "aaaabbaa " * 900
    return [*found, *(w * 1 + "," for w in vocabulary[:9] for _ in range(300)), chain, "x" * 3000 + " " + "x" * 3000,
            "x" * 2999 + "1" + "x" * 2999, None, "", "12 ×÷ ЖЖЖЖЖ"]


@pytest.mark.parametrize("file_words", [3, 20_000])
def test_variants_equal_all_pairs(spark, texts, file_words):
    lower = {k: k + 32 for k in range(65, 91)}
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in runs.items() if len(w) >= 4 and n >= 2}
    forms, expected = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if abs(len(w) - len(word)) < 2 and is_near(w, word))
        has_form = bool(near) and -near[0][0] >= 10 * n
        forms[word] = near[0][1] if has_form else None
        expected[word] = (forms[word], n, len(near), -near[0][0] if has_form else None)
    docs = spark.createDataFrame([(t, "a", "b") for t in texts], "text string, word string, n string").repartition(3)
    found = {r.word: r for r in spelling_variants(docs, min_chars=4, file_words=file_words).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in found.items()} == expected
    for word, row in found.items():
        while forms[word]:
            word = forms[word]
        assert row.root == word
    assert found["aaaabbbb"].root == "aaaabbaa" and found["aaaabbbb"].form == "aaaabbba"


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
