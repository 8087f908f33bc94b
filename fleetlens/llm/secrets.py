"""Secret scan: known credential shapes, and random strings by token efficiency.

A byte-pair vocabulary spells ordinary text with few tokens, because it has
learned the strings that people write.  Random strings hold nothing it knows:
they cost a token for every one or two characters.  Long unbroken strings with
a low number of characters per token are therefore reported, unless they have
the form of a digest or a UUID, or are identifiers made of words it knows.

Spans are given as ``kind:start:end`` in code points, end exclusive.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from fleetlens.llm.common import extended, read_table

#: Kinds of credentials with a fixed shape, in the order in which ties are listed:
#: the pattern, the group whose length counts, and its smallest length.
SHAPES = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
ANY_CASE = {"assign"}
#: How a vocabulary file's tokenizer cuts a text before it merges bytes.
TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Strings that look random and are none: digests (MD5, SHA-1, SHA-2), UUIDs and numbers.
ORDINARY = re.compile(
    r"[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_-]+")
#: The form of snake_case, kebab-case and camelCase names with a number, and their parts.
#: Runs of letters and of separators alternate, so a string can be matched in one way only.
IDENTIFIER = re.compile(r"[A-Za-z]+([_/+-]+[A-Za-z]+)*[_-]?[0-9]{0,4}")
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def encoding_of(vocabulary: bytes, special: dict[str, int] | None = None) -> tiktoken.Encoding:
    """The tokenizer of a vocabulary file's content: lines of a base64 token and its rank."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens=special or {})


def shaped_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the kinds in ``SHAPES``: leftmost matches, the short ones dropped."""
    found = []
    for kind, pattern in _compiled().items():
        _, group, least = SHAPES[kind]
        found += [(*m.span(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


@cache
def _compiled() -> dict[str, re.Pattern]:
    patterns = {kind: pattern for kind, (pattern, _, _) in SHAPES.items()}
    # A run too short to count need not be tried from each of its characters.
    patterns["hex"] = f"(?<![0-9a-f])[0-9a-f]{{{SHAPES['hex'][2]},}}"
    return {kind: re.compile(x, re.ASCII | re.IGNORECASE * (kind in ANY_CASE)) for kind, x in patterns.items()}


def _made_of_words(value: str, count_tokens: Callable[[str], int], max_ratio: float) -> bool:
    """Whether ``value`` is an identifier whose parts each are one token or have long tokens."""
    return IDENTIFIER.fullmatch(value) is not None and all(
        (n := count_tokens(part)) == 1 or len(part) > max_ratio * n for part in PART.findall(value))


def random_spans(text: str, count_tokens: Callable[[str], int], least: int = 20,
                 max_ratio: float = 2.0) -> list[tuple[int, int, str]]:
    """Unbroken strings of ``least`` characters or more with at most ``max_ratio`` characters per token.

    Short words and separators cost identifiers many tokens, so these are judged by their parts.
    """
    found = []
    for m in re.finditer(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{least},}}", text, re.ASCII):
        value = m[0].strip("-_/+")
        if (len(value) >= least and not ORDINARY.fullmatch(value) and len(value) <= max_ratio * count_tokens(value)
                and not _made_of_words(value, count_tokens, max_ratio)):
            found.append((*m.span(), "random"))
    return found


def _in_order(spans: list[tuple[int, int, str]]) -> str:
    rank = {kind: i for i, kind in enumerate([*SHAPES, "random"])}
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda x: (x[0], rank[x[2]], x[1])))


def masked(text: str, spans: str, mask: str = "[secret]") -> str:
    """``text`` with the given spans, overlapping ones merged, replaced by ``mask``."""
    out, at = [], 0
    for a, b in sorted(tuple(map(int, x.split(":")[1:])) for x in spans.split(",") if x):
        if a >= at:
            out += [text[at:a], mask]
        at = max(at, b)
    return "".join(out) + text[at:]


def scan_secrets(docs: DataFrame, vocabulary: str | None = None, text_column: str = "text",
                 least: int = 20, max_ratio: float = 2.0, mask: bool = False) -> DataFrame:
    """``docs`` with the columns ``n_assign``, ``n_access``, ``n_hex``, ``base_spans`` and ``spans``.

    ``vocabulary`` is a file of token ranks, by default byte_bpe_50k.tiktoken in
    the folder that TOKENIZER_DIR names; the driver reads it and sends it along.
    With ``mask``, the text's spans are replaced as well.  A null text has no
    spans and stays null.  Texts are read whole, of any length, and repeated rows
    are returned as often as given.  Columns of these names in ``docs`` are
    replaced.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    added = dict.fromkeys(["n_assign", "n_access", "n_hex"], LongType()) | dict.fromkeys(["base_spans", "spans"], StringType())
    rows = docs.drop(*added)
    schema = extended(rows.schema, added)
    at = rows.columns.index(text_column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(ranks.value)
        tokens = lambda value: len(encoding.encode_ordinary(value))
        for batch in batches:
            texts, base, every = batch.column(at).to_pylist(), [], []
            for text in texts:
                shaped = shaped_spans(text or "")
                base.append(_in_order(shaped))
                every.append(_in_order(shaped + random_spans(text or "", tokens, least, max_ratio)))
            columns = list(batch.columns)
            if mask:
                columns[at] = pa.array([x and masked(x, s) for x, s in zip(texts, every)], batch.column(at).type)
            counts = [pa.array([x.count(f"{kind}:") for x in base], pa.int64()) for kind in SHAPES]
            yield pa.RecordBatch.from_arrays([*columns, *counts, pa.array(base, pa.string()), pa.array(every, pa.string())],
                                             [*batch.schema.names, *added])

    return rows.mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, tables_path: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the shaped spans, and all spans."""
    docs = read_table(spark, tables_path, "documents").select("doc_id", "text")
    return scan_secrets(docs).select("doc_id", "n_assign", "n_access", "n_hex",
                                     F.sha2("base_spans", 256).alias("base_sha256"), "spans")
