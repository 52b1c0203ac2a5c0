"""Repetition inside texts against a comparison of all places."""

from __future__ import annotations

import random
import re

from casetrail.llm.repetition import repetition_rules

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, n_words string, id string"


def measured(text, window, min_repeat):
    """Words in windows that occur again for both lengths, and the longest repeat."""
    words = WORDS.findall(text)
    n = len(words)
    longest = [0] * n
    for i in range(n):
        for j in range(i + 1, n):
            k = 0
            while j + k < n and words[i + k] == words[j + k]:
                k += 1
            longest[i], longest[j] = max(longest[i], k), max(longest[j], k)
    covered = [len({p for i in range(n) if longest[i] >= w for p in range(i, i + w)}) for w in (window, min_repeat)]
    return (*covered, max(longest, default=0))


def test_measures_equal_a_comparison_of_all_places(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choices("ab#cdé"[: rng.randint(1, 6)], k=rng.randint(0, 60))) for _ in range(120)]
    texts += ["a b\n \na b\r\na b\n", " \t", "", None, "x" * 4000, "$ é|<\n$ é|<", "a b c d e f g h " * 3]
    docs = spark.createDataFrame([(k % 100, t, "x", None) for k, t in enumerate(texts)] , SCHEMA).repartition(3)
    found = repetition_rules(docs, window=3, min_repeat=5, max_covered=0.3, max_repeat=12).collect()
    expected = []
    for k, text in enumerate(t or "" for t in texts):
        words = WORDS.findall(text)
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        repeated, covered, longest = measured(text, 3, 5)
        expected.append((k % 100, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), repeated, covered, longest,
                         covered > 0.3 * len(words) or longest > 12))
    assert sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_covered,
                   r.longest_repeat, r.repetitive) for r in found) == sorted(expected)
    assert all((r.n_repeats > 0) == (r.n_covered > 0) for r in found)


def test_long_texts_of_one_word_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "long " * 200_000, "", ""), (None, "long", "", "")], SCHEMA)
    found = {r.doc_id: r for r in repetition_rules(docs).collect()}
    assert (found[1].longest_repeat, found[1].n_covered, found[1].repetitive) == (199_999, 200_000, True)
    assert not found[None].repetitive
    assert repetition_rules(docs.limit(0)).count() == 0
