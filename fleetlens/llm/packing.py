"""Packing token sequences for training, as vector bin packing.

A sequence has room for so many tokens, so many examples and so many tokens
that bear loss.  It is filled from a pool of waiting examples: of those that
fit in all three respects, the one comes next whose needs have the largest dot
product with the room that is left.  An example that takes much of what is
plentiful thus comes before one that uses up what is scarce.

When none fits, an example is cut to fill the sequence.  What still is not full
is shortened to a power of two, a length that needs no padding, and the rest
goes back to the pool.

Each task packs its own part of the table and keeps a pool of bounded size, so
nothing is shuffled and a lost executor costs only its unfinished parts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.common import batches_of, read_table
from fleetlens.llm.secrets import encoding_of

#: Examples that wait to be placed in a sequence.
POOL = 1024


class Limits(NamedTuple):
    """What a sequence may hold at most."""

    tokens: int = 2048
    examples: int = 256
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """Ids of an example from ``start`` on; those from ``loss_from`` on, counted in the example, bear loss."""

    example: tuple
    start: int
    loss_from: int
    ids: np.ndarray

    def needs(self) -> tuple[int, int, int]:
        return len(self.ids), 1, len(self.ids) - min(max(self.loss_from - self.start, 0), len(self.ids))

    def fitting(self, tokens: float, loss_tokens: float) -> int:
        """How many of its first ids fit."""
        return int(min(len(self.ids), tokens, max(self.loss_from - self.start, 0) + loss_tokens))

    def split(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(ids=self.ids[length:], start=self.start + length)


class Pool:
    """Pieces that wait for a place, and what they need."""

    def __init__(self, limits: Limits, cut: bool):
        self.limits, self.cut = np.array(limits, float), cut
        self.pieces: list[Piece] = []
        self.needs = np.empty((POOL + 2 * limits.examples, 3))

    def add(self, piece: Piece) -> None:
        if len(piece.ids):
            self.needs[len(self.pieces)] = piece.needs()
            self.pieces.append(piece)

    def take(self, at: int) -> Piece:
        """Remove a piece; the last one moves to its place."""
        piece, last = self.pieces[at], self.pieces.pop()
        if at < len(self.pieces):
            self.pieces[at], self.needs[at] = last, self.needs[len(self.pieces)]
        return piece

    def next_sequence(self) -> list[Piece]:
        """Pieces that fill a sequence, taken from the pool."""
        placed: list[Piece] = []
        room = self.limits.copy()
        while self.pieces:
            needs = self.needs[:len(self.pieces)]
            match = np.where((needs <= room).all(axis=1), needs @ (room / self.limits ** 2), -1.0)
            best = int(match.argmax())
            if match[best] < 0:
                break
            placed.append(self.take(best))
            room -= placed[-1].needs()
        if self.pieces and room.min() >= 1 and (self.cut or not placed):
            piece = self.take(int(self.needs[:len(self.pieces), 0].argmax()))
            head, rest = piece.split(piece.fitting(room[0], room[2]))
            placed.append(head)
            self.add(rest)
        length = sum(len(x.ids) for x in placed)
        excess = length - (1 << length.bit_length() - 1) if self.cut and length < self.limits[0] else 0
        while excess:
            last = placed.pop()
            head, rest = last.split(max(len(last.ids) - excess, 0))
            excess -= len(rest.ids)
            self.add(rest)
            placed += [head] if len(head.ids) else []
        return placed


def sequences(examples: Iterator[Piece], limits: Limits = Limits(), cut: bool = True) -> Iterator[list[Piece]]:
    """All ids of the examples in sequences within the limits.

    With ``cut``, examples may be cut anywhere, and every sequence is full or
    has a power of two of tokens.  Otherwise only examples that are too large
    for a sequence of their own are cut.
    """
    pool = Pool(limits, cut)
    for piece in examples:
        while piece.fitting(limits.tokens, limits.loss_tokens) == limits.tokens:
            head, piece = piece.split(limits.tokens)
            yield [head]
        pool.add(piece._replace(ids=piece.ids.copy()))  # not all of a long example's ids stay in memory
        while len(pool.pieces) >= POOL:
            yield pool.next_sequence()
    while pool.pieces:
        yield pool.next_sequence()


@cache
def tokenizer(folder: str, name: str = "byte_bpe_50k") -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, for a vocabulary stored as ``name`` with .json and .tiktoken.

    Both files give the same ids.  The second form is four times as fast but
    gives up on white space of a million characters, which the first form reads.
    """
    special = {x.content: i for i, x in Tokenizer.from_file(f"{folder}/{name}.json").get_added_tokens_decoder().items()}
    fast = encoding_of(Path(folder, f"{name}.tiktoken").read_bytes(), special)

    def ids_of(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            slow = Tokenizer.from_file(f"{folder}/{name}.json")
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    return ids_of


def pack_texts(docs: DataFrame, limits: Limits = Limits(), cut: bool = True, end_id: int = 1, tokenizers: str | None = None,
               id_column: str = "doc_id", text_column: str = "text", prompt_column: str | None = None) -> DataFrame:
    """The texts as token ids, packed in sequences.

    An example is its prompt, if there is a column of prompts, its text and
    ``end_id``.  Ids of the prompt bear no loss.  Null texts are empty, and
    repeated rows are packed as often as given.  ``cut`` is as in
    ``sequences``; ``tokenizers`` is the folder of vocabulary files, by default
    that in ``TOKENIZER_DIR``.

    Returns a row for each piece: ``id``, ``start`` (ids of the example before
    it), ``example_tokens``, ``sequence_id``, ``offset`` (its place in the
    sequence) and ``ids``, packed as little-endian 32-bit numbers.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    prompt = F.coalesce(prompt_column, F.lit("")) if prompt_column else F.lit("")
    rows = docs.select(F.col(id_column).cast("long"), prompt, F.coalesce(text_column, F.lit("")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = tokenizer(folder)
        first = TaskContext.get().partitionId() << 33

        def examples() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, prompt, text in zip(*batch.columns):
                    before = ids_of(prompt.as_py())
                    ids = np.concatenate([before, ids_of(text.as_py()), [end_id]]).astype("<u4")
                    yield Piece((doc_id.as_py(), len(ids)), 0, len(before), ids)

        def pieces() -> Iterator[tuple]:
            for number, sequence in enumerate(sequences(examples(), limits, cut), first):
                offset = 0
                for piece in sequence:
                    doc_id, size = piece.example
                    yield doc_id, piece.start, size, number, offset, piece.ids.tobytes()
                    offset += len(piece.ids)

        longs = dict.fromkeys(["id", "start", "example_tokens", "sequence_id", "offset"], pa.int64())
        yield from batches_of(longs | {"ids": pa.binary()}, pieces(), rows=2000)

    return rows.mapInArrow(scan, "id long, start long, example_tokens long, sequence_id long, offset long, ids binary")


def document_sequences(spark: SparkSession, tables_path: str) -> DataFrame:
    """Every document packed in sequences of 2048 tokens: where each of its pieces went."""
    return pack_texts(read_table(spark, tables_path, "documents")).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")
