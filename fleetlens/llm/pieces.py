"""Encoding texts into subword pieces and back, with a unigram piece model.

Spaces are part of the pieces: each stands for the whitespace marker, and one
is put before the text.  Of all ways to spell a text in pieces, encoding takes
the one with the highest sum of log scores (Viterbi), finding the pieces that
start at a place by walking a double-array trie.  A character that no piece
covers falls back to its UTF-8 bytes, so decoding restores every text exactly,
also one that holds the marker character itself.

No piece holds a space after another character.  A text can thus be cut before
each run of spaces, and each distinct word is spelled once per batch, many
words at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from fleetlens.llm.common import extended, read_table

MARKER = "▁"
#: Score of a character without a piece, below the lowest score of any piece.
UNKNOWN = 10.0
#: Words of more bytes are spelled one by one.
WIDE = 48
_CHAR_BYTES = np.array([1] * 192 + [2] * 32 + [3] * 16 + [4] * 16, np.int64)


class Pieces(NamedTuple):
    spelling: list[bytes]  # by piece id; empty for control pieces
    byte_ids: np.ndarray   # piece id of each single byte
    scores: np.ndarray
    base: np.ndarray       # the trie: a node's child for byte c is base[node] + c,
    check: np.ndarray      # if check there names the node
    piece: np.ndarray      # id of the piece that ends at a node, or -1


def load_pieces(path: str) -> Pieces:
    """The pieces of a model file.

    A file of merges lists its pieces by rank instead of by log score.  Their
    scores then follow Zipf's law: a piece's probability is in proportion to
    one over its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) for i in ids]
    names = [model.id_to_piece(i) for i in ids]
    single = np.zeros(256, np.int32)
    for i in ids:
        if model.is_byte(i):
            single[int(names[i][3:5], 16)] = i
    spelling = [b"" if s else bytes([int(x[3:5], 16)]) if model.is_byte(i) else x.replace(MARKER, " ").encode()
                for i, x, s in zip(ids, names, special)]
    usable = {spelling[i]: i for i in ids if spelling[i] and not model.is_byte(i) and b" " not in spelling[i].lstrip(b" ")}
    scores = np.array([model.get_score(i) for i in ids])
    chosen = np.array(sorted(usable.values()))
    if len(chosen) and (np.diff(scores[chosen]) == -1).mean() > 0.9:
        ranks = 1 - scores + scores[chosen].max()
        scores = -np.log(np.maximum(ranks, 1)) - np.log(np.log(len(chosen)) + 0.5772)
    return Pieces(spelling, single, scores, *build_trie(usable))


def build_trie(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Arrays ``base``, ``check`` and ``piece`` of a double-array trie; the root is node 0."""
    children: list[dict[int, int]] = [{}]
    ends = {}
    for text, number in pieces.items():
        node = 0
        for c in text:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
            node = children[node][c]
        ends[node] = number
    place, used, free, tail = [0] * len(children), bytearray(1 << 22), 1, 1
    used[0] = 1
    base = np.zeros(len(used), np.int32)
    check, piece = np.full((2, len(used)), -1, np.int32)
    for node, below in enumerate(children):  # parents come before their children
        if node in ends:
            piece[place[node]] = ends[node]
        if not below:
            continue
        while used[free]:
            free += 1
        first, last = free - min(below), tail - min(below)  # a few tries to fill gaps, else behind all others
        tries = (*range(first, first + 16), *range(last - 200, last))
        at = next((x for x in tries if x >= 0 and not any(used[x + c] for c in below)), last)
        base[place[node]] = at
        for c, child in below.items():
            used[at + c], check[at + c], place[child] = 1, place[node], at + c
        tail = max(tail, at + max(below) + 1)
        if tail + 512 > len(used):
            used += bytes(len(used))
            base, check, piece = (np.concatenate([x, np.full(len(x), fill, np.int32)])
                                  for x, fill in ((base, 0), (check, -1), (piece, -1)))
    return base[:tail + 256], check[:tail + 256], piece[:tail + 256]


def spell(text: bytes, model: Pieces) -> list[int]:
    """Piece ids of the best spelling of one text; of equal ones, that with the longest last pieces."""
    base, check, piece = model.base, model.check, model.piece
    scores, unknown = model.scores, model.scores.min() - UNKNOWN
    best, came = [-np.inf] * (len(text) + 1), [(0, 0)] * (len(text) + 1)
    best[0] = 0.0
    for at in range(len(text)):
        if best[at] == -np.inf:
            continue
        end = min(at + int(_CHAR_BYTES[text[at]]), len(text))
        if best[at] + unknown > best[end]:
            best[end], came[end] = best[at] + unknown, (at, -1)
        node = 0
        for end in range(at, len(text)):
            child = base[node] + text[end]
            if check[child] != node:
                break
            node = child
            if piece[node] >= 0 and best[at] + scores[piece[node]] > best[end + 1]:
                best[end + 1], came[end + 1] = best[at] + scores[piece[node]], (at, piece[node])
    out, at = [], len(text)
    while at:
        start, number = came[at]
        out += [int(number)] if number >= 0 else [int(x) for x in model.byte_ids[list(text[start:at][::-1])]]
        at = start
    return out[::-1]


def spell_many(words: list[bytes], model: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words of up to ``WIDE`` bytes, one after another, and how many each has."""
    sizes = np.array([len(x) for x in words])
    width = int(sizes.max())
    text = np.frombuffer(b"".join(x.ljust(width + 1, b"\0") for x in words), np.uint8).reshape(len(words), width + 1)
    best = np.full((len(words), width + 5), -np.inf)
    start, number = np.zeros(best.shape, np.int16), np.full(best.shape, -1, np.int32)
    best[:, 0] = 0
    unknown = model.scores.min() - UNKNOWN

    def offer(rows: np.ndarray, at: int, end, score, ids) -> None:
        better = score > best[rows, end]
        rows, end = rows[better], end[better] if isinstance(end, np.ndarray) else end
        best[rows, end], start[rows, end] = score[better], at
        number[rows, end] = ids[better] if isinstance(ids, np.ndarray) else ids

    for at in range(width):
        rows = np.flatnonzero((sizes > at) & (best[:, at] > -np.inf))
        offer(rows, at, np.minimum(at + _CHAR_BYTES[text[rows, at]], sizes[rows]), best[rows, at] + unknown, -1)
        node = np.zeros(len(rows), np.int32)
        for end in range(at, width):
            child = model.base[node] + text[rows, end]
            going = (model.check[child] == node) & (sizes[rows] > end)
            rows, node = rows[going], child[going]
            if not len(rows):
                break
            whole = model.piece[node] >= 0
            ids = model.piece[node[whole]]
            offer(rows[whole], at, end + 1, best[rows[whole], at] + model.scores[ids], ids)
    rows, ends = np.arange(len(words)), sizes.astype(np.int64)
    steps = []
    while len(rows := rows[ends[rows] > 0]):
        end = ends[rows]
        steps.append((rows, start[rows, end].astype(np.int64), end, number[rows, end]))
        ends[rows] = start[rows, end]
    word, a, b, ids = (np.concatenate(x) for x in zip(*steps))
    order = np.lexsort((a, word))
    word, a, b, ids = word[order], a[order], b[order], ids[order]
    times = np.where(ids >= 0, 1, b - a)
    offset = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    word, ids = np.repeat(word, times), np.repeat(ids, times)
    ids = np.where(ids >= 0, ids, model.byte_ids[text[word, np.repeat(a, times) + offset]])
    return ids.astype(np.int32), np.bincount(word, minlength=len(words))


def encode_texts(texts: list[bytes | None], model: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, one after another, and how many each text has; null has none."""
    known: dict[bytes, int] = {}
    sequence, lengths = [], []
    for text in texts:
        words = re.findall(rb" +[^ ]*", b" " + text) if text is not None else []
        sequence += [known.setdefault(x, len(known)) for x in words]
        lengths.append(len(words))
    if not known:
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    words, parts, counts = list(known), [], np.zeros(len(known), np.int64)
    sizes = np.array([len(x) for x in words])
    order = np.argsort(sizes, kind="stable")
    narrow = order[:np.searchsorted(sizes[order], WIDE, "right")]
    for i in range(0, len(narrow), 1 << 15):
        chosen = narrow[i:i + (1 << 15)]
        ids, counts[chosen] = spell_many([words[j] for j in chosen], model)
        parts.append(ids)
    for j in order[len(narrow):]:
        parts.append(np.array(spell(words[j], model), np.int32))
        counts[j] = len(parts[-1])
    ids = np.concatenate(parts)
    begins = np.empty(len(words), np.int64)
    begins[order] = np.cumsum(counts[order]) - counts[order]
    sequence = np.array(sequence, np.int64)
    times = counts[sequence]
    ends = np.cumsum(times)
    places = np.arange(ends[-1]) + np.repeat(begins[sequence] - (ends - times), times)
    cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(lengths)])]
    return ids[places], np.diff(cuts)


def decode_ids(ids: list[int], spelling: list[bytes]) -> str:
    """The text of some pieces, without the space put before it."""
    return b"".join([spelling[i] for i in ids])[1:].decode("utf-8", "replace")


def encode(docs: DataFrame, model: Pieces, text_column: str = "text", ids_column: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of each text; null for a null text, one space's piece for an empty one.

    A column of the name ``ids_column`` in ``docs`` is replaced.
    """
    rows, sent = docs.drop(ids_column), docs.sparkSession.sparkContext.broadcast(tuple(model))
    at = rows.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(*sent.value)
        for whole in batches:
            for batch in (whole.slice(i, 5000) for i in range(0, whole.num_rows, 5000)):
                texts = batch.column(at).cast(pa.binary()).to_pylist()
                ids, counts = encode_texts(texts, pieces)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32),
                                   mask=np.array([x is None for x in texts] + [False]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(ids))],
                                                 [*batch.schema.names, ids_column])

    return rows.mapInArrow(run, extended(rows.schema, {ids_column: ArrayType(IntegerType())}))


def decode(encoded: DataFrame, model: Pieces, ids_column: str = "pieces", text_column: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each row's piece ids; null for null.  A column of that name is replaced."""
    rows, sent = encoded.drop(text_column), encoded.sparkSession.sparkContext.broadcast(model.spelling)
    at = rows.columns.index(ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                texts = [None if x is None else decode_ids(x, sent.value) for x in batch.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 [*batch.schema.names, text_column])

    return rows.mapInArrow(run, extended(rows.schema, {text_column: StringType()}))


def default_pieces() -> Pieces:
    """The model piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, tables_path: str) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding them restores the text."""
    model = default_pieces()
    docs = read_table(spark, tables_path, "documents").select("doc_id", "text")
    restored = decode(encode(docs, model), model)
    return restored.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                           F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))
