"""Packing keeps every id once, within the limits, and with next to no padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import packing

ODD_TEXTS = [None, "", " \n", "Ça va? 日本語 ▁ 😀", "word " * 30_000, "x" * 100_000, " " * 1_000_000, "a<|endoftext|>'s \x1c \x85  b", "The cat", "The cat"]


def reference_ids(text):
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [*vocabulary.encode(text or "", add_special_tokens=False).ids, 1]


def restored(rows):
    """Ids by example, and the ids, pieces and places of each sequence."""
    examples, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        examples[r.id][r.start] = ids
        sequences[r.sequence_id].append((r.offset, len(ids)))
    whole = {}
    for doc_id, pieces in examples.items():
        whole[doc_id] = []
        for start, ids in sorted(pieces.items()):
            assert start == len(whole[doc_id])
            whole[doc_id] += ids
    for pieces in sequences.values():
        pieces.sort()
        assert [x for x, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    return whole, {k: sum(n for _, n in v) for k, v in sequences.items()}


def test_documents_are_packed_whole(spark):
    draw = random.Random(2)
    texts = ODD_TEXTS + [" ".join(f"w{draw.randrange(999)}" for _ in range(int(draw.expovariate(0.01)))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids", "2 as start")
    rows = packing.pack_texts(docs.repartition(3)).collect()
    whole, lengths = restored(rows)
    assert whole == {i: reference_ids(x) for i, x in enumerate(texts)}
    assert all(r.example_tokens == len(whole[r.id]) for r in rows)
    assert all(n <= 2048 and (n == 2048 or n.bit_count() == 1) for n in lengths.values())
    assert sum(n == 2048 for n in lengths.values()) >= len(lengths) - 3 * 11


@pytest.mark.parametrize("cut", [True, False])
def test_all_three_limits_hold(cut):
    draw = np.random.default_rng(4)
    limits = packing.Limits(tokens=500, examples=6, loss_tokens=200)
    sizes = draw.integers(1, 80, (20_000, 2))
    sizes[:20] *= 9  # too large for a sequence
    examples = [packing.Piece((i,), 0, int(prompt), np.arange(prompt + answer)) for i, (prompt, answer) in enumerate(sizes)]
    found = list(packing.sequences(iter(examples), limits, cut))
    assert all((np.sum([x.needs() for x in s], axis=0) <= limits).all() for s in found)
    pieces = defaultdict(list)
    for piece in (x for s in found for x in s):
        pieces[piece.example[0]].append((piece.start, piece.ids.tolist()))
    assert all(sum((ids for _, ids in sorted(pieces[i])), []) == list(range(sum(x))) for i, x in enumerate(sizes))
    if not cut:
        assert all(len(pieces[i]) == 1 for i, x in enumerate(sizes) if sum(x) <= 500 and x[1] <= 200)
        fewest = max(sizes.sum() / 500, len(sizes) / 6, sizes[:, 1].sum() / 200)
        assert len(found) < 1.1 * fewest


def test_prompts_bear_no_loss(spark):
    # An answer has 11 tokens with its last space and the end mark, so four of them fit.
    docs = spark.createDataFrame([(i, "question " * 9, "answer " * 9) for i in range(40)], "doc_id long, q string, text string")
    rows = packing.pack_texts(docs.coalesce(1), packing.Limits(2048, 64, 44), cut=False, prompt_column="q").collect()
    assert len(rows) == 40 and len({r.sequence_id for r in rows}) == 10


def test_no_documents_give_no_sequences(spark):
    assert packing.pack_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
