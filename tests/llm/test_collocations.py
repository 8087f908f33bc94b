"""Phrase mining against direct counting of all phrases in Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import collocations

ODD_TEXTS = [None, "", " \t ", "...", "a.a a,a", "Ça va ça va? 日本語 ▁ 😀 日本語 ▁ 😀", "no no " * 30_000, "x" * 100_000, "The cat", "The cat"]


def counted(rows):
    """Occurrences of all phrases of one to three words and of all words, by group."""
    counts = Counter()
    for _, group, text in rows:
        lowered = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            counts[group or "und", ()] += len(words)
            counts.update((group or "und", tuple(words[i:i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return counts


def expected(counts, least, top, covered):
    found = {}
    for (group, words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[group, words[:k]], counts[group, words[k:]]
                cuts.append((1_000_000 * a * a // (left * right), k, left, right))
            found[group, words] = (a, *min(cuts))
    kept = {}
    for (group, words), (a, score, _, left, right) in found.items():
        around = [x[0] for (g, w), x in found.items() if g == group and len(w) > len(words)
                  and words in [w[i:i + len(words)] for i in range(len(w))]]
        if not any(100 * x >= covered * a for x in around):
            kept.setdefault(group, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(group, i + 1, phrase.decode(), -a, left, right, counts[group, ()], -score)
            for group, rows in kept.items() for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top])}


@pytest.mark.parametrize("seed", [1, 2])
def test_phrases_equal_direct_counts(spark, monkeypatch, seed):
    monkeypatch.setattr(collocations, "BLOCK", 2000)
    draw = random.Random(seed)
    names = [f"w{i}é" for i in range(40)] + ["The", "OF", "x|y"]
    texts = ODD_TEXTS + ["".join(draw.choice(names[:draw.randrange(2, 43)]) + draw.choice(["  ", " ", " ", "\t", ". ", ",\n"])
                                 for _ in range(150)) for _ in range(60)]
    rows = [(i // 2, draw.choice(["en", None, "und", "fr"]), text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "1 as phrase", "2 as n", "3 as grp")
    found = collocations.collocations(docs.repartition(3), least=4, top=50)
    assert {tuple(r) for r in found.collect()} == expected(counted(rows), 4, 50, 50)


def test_phrases_that_the_sample_misses_are_found(spark):
    rows = [(i, "en", f"rare{i % 9} pair{i % 9} met{i % 9}") for i in range(90)]
    docs = spark.createDataFrame(rows, "id long, grp string, text string").select("grp", "text")
    found = collocations.frequent_phrases(docs, 10, share=0.0)
    assert {(r.phrase, r.n) for r in found.collect()} == {("", 270)} | {
        (x.format(i), 10) for i in range(9) for x in ("rare{0}", "pair{0}", "met{0}", "rare{0} pair{0}", "pair{0} met{0}",
                                                     "rare{0} pair{0} met{0}")}


def test_a_full_bit_table_changes_no_count(spark, monkeypatch):
    rows = [("en", "a b c a b. c a b c")] * 5
    docs = spark.createDataFrame(rows, "grp string, text string")
    exact = set(collocations.frequent_phrases(docs, 5).collect())
    monkeypatch.setattr(collocations, "_bits", lambda phrases: np.full(4, ~np.uint64(0)))
    assert set(collocations.frequent_phrases(docs, 5).collect()) == exact


def test_scores_of_huge_counts_are_exact(spark):
    big = 123_456_789_012_345
    rows = [("en", "", 0, big), ("en", "a", 1, big - 7), ("en", "b", 1, big - 9), ("en", "a b", 2, big // 3)]
    found = collocations.best_bound(spark.createDataFrame(rows, "grp string, phrase string, words int, n long")).first()
    assert found.score == 1_000_000 * (big // 3) ** 2 // ((big - 7) * (big - 9))


def test_no_texts_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
