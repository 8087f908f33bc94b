"""The filter audit against a simulation of all orders, document by document."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from fleetlens.llm import filter_audit

ODD_TEXTS = [None, "", " \n", "!!!", "Ça va? 日本語 ▁ 😀", "word " * 30_000, "x" * 100_000, "ABC & D", "ABC & D", " " * 120]


def failures(rows):
    """The letters of the filters that each document fails."""
    found = []
    for doc_id, _, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)),
                 doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in rows)]
        found.append({x for x, fail in zip("ABCDE", fails) if fail})
    return found


def simulated(rows, labels):
    parts = defaultdict(list)
    for (doc_id, part, _), fails in zip(rows, failures(rows)):
        mine = [x for x in labels if x[0] == doc_id and doc_id is not None]
        parts[part or ""].append((fails, any(x[1] == 1 for x in mine), any(x[2] == 1 for x in mine)))
    result = set()
    for part, docs in parts.items():
        steps, by_filter = [], defaultdict(int)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                by_filter[name] += len(gone)
                steps.append((name, part, "".join(order), step, len(left), len(gone), sum(name in x[0] for x in docs) - len(gone),
                              sum(x[0] == {name} for x in docs), sum(x[1] for x in gone), sum(x[2] for x in gone)))
        result |= {(*x[1:], by_filter[x[0]]) for x in steps}
    return result


def test_counts_equal_a_simulation(spark):
    draw = random.Random(3)
    texts = ODD_TEXTS + [" ".join(draw.choice(["Ab", "cd", "E#f", f"g{draw.randrange(999)}"][draw.randrange(4):])
                                  for _ in range(draw.choice([20, 120]))) for _ in range(50)]
    texts += texts[:30]
    rows = [(None if i % 17 == 5 else i if i > 6 else i // 2, draw.choice(["en", "fr", None, ""]), x) for i, x in enumerate(texts)]
    labels = [(i % 60, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(70)] + [(None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "1 as mask", "'p' as part", "2 as first")
    masks = filter_audit.failed_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = [tuple(r) for r in filter_audit.audit_filters(masks, "ABCDE").collect()]
    assert len(found) == 3 * 600 and set(found) == simulated(rows, labels)


def test_packed_sums_hold_huge_counts(spark):
    n = (1 << 62) + 12345
    orders = filter_audit.np.array(list(permutations(range(3))))
    total = n * filter_audit.packed_outcomes(0b011, orders) + 5 * filter_audit.packed_outcomes(0b100, orders)
    first = {tuple(o): tuple(r) for o, r in zip(orders, filter_audit.unpacked(total, orders))}
    assert first[2, 1, 0] == (5, n, 0) and first[0, 2, 1] == (n, 5, 0)


def test_no_documents_have_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    masks = filter_audit.failed_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_audit.audit_filters(masks, "ABCDE").count() == 0
