"""Language-model scores of texts by prediction by partial matching on bytes.

The model is a trie of byte contexts of up to three bytes.  A byte that was
seen after the longest context gets its share there.  Otherwise the model pays
for an escape, as likely as the context has distinct followers, and asks the
next shorter context, in which the bytes already ruled out no longer count.
Below the empty context all bytes left are equally likely.

The counts come from every training text.  Because nothing adapts while
scoring, each context's distribution is worked out once.  All contexts of up to
two bytes and the most frequent ones of three are sent to the tasks: at most
131,328 contexts of 256 bytes, or 135 MB.  All other contexts of three bytes
stay in a table that grows with the corpus.  It tells how much more likely each
byte is there than after the next shorter context, and is joined to the texts
that hold them, so a score does not depend on which contexts were sent.

Beside it stands a word-frequency baseline, which is split in the same way:
only the most frequent words are sent to the tasks, and all others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import id_remainder, materialise, read_table, text_bytes

#: Never part of UTF-8, so it can mark where a text starts and ends.
EDGE = 0xFF
#: Stands for the end of a text among its words: no word can hold a space.
END = b" "
#: Bytes of text that are counted or looked up at once.
BLOCK = 1 << 22
#: Contexts of three bytes that are sent to the tasks; the others are joined.
CONTEXTS = 1 << 16


def _codes(text: bytes) -> Iterator[np.ndarray]:
    """Each byte of the text, and its end, with the three bytes before it: 32-bit numbers."""
    padded = np.frombuffer(bytes([EDGE] * 3) + text + bytes([EDGE]), np.uint8)
    for at in range(0, len(padded) - 3, BLOCK):
        part = padded[at:at + BLOCK + 3].astype(np.uint32)
        yield part[:-3] << 24 | part[1:-2] << 16 | part[2:-1] << 8 | part[3:]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, place = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
    return codes, np.bincount(place, np.concatenate([n for _, n in parts]), len(codes)).astype(np.int64)


def gram_counts(texts: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes of some texts and how often each occurs."""
    found, pending, size = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))], [], 0
    for text in texts:
        for codes in _codes(text):
            pending.append(codes)
            size += len(codes)
            if size >= BLOCK:
                found.append(np.unique(np.concatenate(pending), return_counts=True))
                pending, size = [], 0
        if len(found) > 16:
            found = [_merged(found)]
    if pending:
        found.append(np.unique(np.concatenate(pending), return_counts=True))
    return _merged(found)


def corpus_counts(texts: DataFrame) -> DataFrame:
    """``kind``, ``key`` and ``n`` over all texts: words, and bytes with their three predecessors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        grams = []

        def rows(kind: str, keys: list[bytes], n) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(keys), pa.string()), pa.array(keys, pa.binary()), pa.array(n, pa.int64())],
                ["kind", "key", "n"])

        for batch in batches:
            texts = text_bytes(batch.column(0))
            for text in texts:
                words.update(text.lower().split())
                words[END] += 1
            grams = [_merged([*grams, gram_counts(texts)])]
            if len(words) > 500_000:
                yield rows("word", list(words), list(words.values()))
                words = Counter()
        yield rows("word", list(words), list(words.values()))
        for codes, n in grams:
            yield rows("gram", [x.to_bytes(4, "big") for x in codes.tolist()], n)

    return (texts.mapInArrow(count, "kind string, key binary, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Distribution of a context: its own followers, and by escape the others under ``shorter``."""
    total, kinds = counts.sum(), np.count_nonzero(counts)
    if not total:
        return shorter
    other = np.where(counts > 0, 0.0, shorter)
    if not other.any():
        return counts / total
    return (counts + kinds * other / other.sum()) / (total + kinds)


def most_frequent(rows: DataFrame, most: int) -> DataFrame:
    """The rows with the largest ``n``, at most ``most``: those above a step that keeps within the limit.

    The steps are sixteenths of a power of two, so only their sizes are read here.
    """
    step = F.floor(F.log2("n") * 16)
    limit = None
    for name, size in rows.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        most -= size
        if most < 0:
            break
        limit = name
    return rows.where(step >= limit) if limit is not None else rows.limit(0)


def frequent_grams(grams: DataFrame, contexts: int = CONTEXTS) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By context length, codes and counts: all of two bytes, and those of the most frequent of three."""
    context = F.substring("key", 1, 3)
    kept = most_frequent(grams.groupBy(context.alias("context")).agg(F.sum("n").alias("n")), contexts)
    three = grams.join(F.broadcast(kept.select("context")), context == F.col("context")).select("key", "n")
    two = grams.groupBy(F.substring("key", 2, 3).alias("key")).agg(F.sum("n").alias("n"))
    found = {}
    for length, rows in ((2, two), (3, three)):
        table = rows.toPandas()
        found[length] = (np.array([int.from_bytes(x, "big") for x in table["key"]], np.int64), table["n"].to_numpy(float))
    return found


def byte_model(grams: dict[int, tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The contexts, shorter ones first, and log10 probabilities of the next byte after each.

    ``grams`` has the codes and counts of ``frequent_grams``.  A context of two bytes is numbered ``1 << 24`` and more, one of three by its bytes.
    """
    one = np.zeros((256, 256))
    codes, counts = grams[2]
    np.add.at(one, ((codes >> 8) & 255, codes & 255), counts)
    none = _blend(one.sum(axis=0), np.full(256, 1 / 256))
    known = dict(enumerate(_blend(x, none) for x in one))
    names, rows = [], list(known.values())
    for length in (2, 3):
        order = np.argsort(grams[length][0])
        keys, n = grams[length][0][order], grams[length][1][order]
        contexts, starts = np.unique(keys >> 8, return_index=True)
        ends = np.append(starts[1:], len(keys))
        for i in range(len(contexts)):
            followers = np.zeros(256)
            followers[keys[starts[i]:ends[i]] & 255] = n[starts[i]:ends[i]]
            context = int(contexts[i])
            row = _blend(followers, known[context & ((1 << 8 * length - 8) - 1)])
            rows.append(row.astype(np.float32) if length == 3 else row)
            names.append(context | (length == 2) << 24)
        known = {name & 0xFFFF: row for name, row in zip(names, rows[256:])}
    return np.array(names, np.int64), np.log10(np.array(rows, np.float32))


def short_rows(names: np.ndarray) -> np.ndarray:
    """Row of the longest context for each two bytes."""
    two = np.arange(1 << 16, dtype=np.int32) & 255
    short = np.flatnonzero(names >= 1 << 24)
    two[names[short] & 0xFFFF] = 256 + short
    return two


def context_rows(names: np.ndarray) -> np.ndarray:
    """Row of the longest context in the model for each three bytes."""
    three = np.tile(short_rows(names), 256)
    long = np.flatnonzero(names < 1 << 24)
    three[names[long]] = 256 + long
    return three


def text_score(text: bytes, index: np.ndarray, table: np.ndarray, first: int) -> tuple[float, np.ndarray, np.ndarray]:
    """log10 probability of the whole text and its end, and what a shorter context than three bytes scored.

    The latter are distinct codes and their counts.  Contexts of three bytes start at the row ``first``.
    """
    flat, score, short = table.reshape(-1), 0.0, []
    for codes in _codes(text):
        rows = index[codes >> 8]
        score += float(flat[(rows << 8) + (codes & 255)].sum(dtype=np.float64))
        short.append(np.unique(codes[rows < first], return_counts=True))
    return score, *(short[0] if len(short) == 1 else _merged(short))


def context_gains(grams: DataFrame, model: Broadcast) -> DataFrame:
    """For each context of three bytes that ``model`` lacks, what it adds to the log10 probabilities of the next shorter one.

    ``bytes`` are its followers and ``gains`` what each gains; any other byte gains ``other``.
    """

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = model.value[:2]
        two, sent = short_rows(names), set(names[names < 1 << 24].tolist())
        for batch in batches:
            out: dict[str, list] = {x: [] for x in ("context", "bytes", "gains", "other")}
            for key, followers in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                context = int.from_bytes(key, "big")
                if context in sent:
                    continue
                counts = np.zeros(256)
                for x in followers:
                    counts[x["key"][3]] = x["n"]
                shorter = table[two[context & 0xFFFF]].astype(float)
                more, seen = np.log10(_blend(counts, 10 ** shorter)) - shorter, np.flatnonzero(counts)
                for name, value in (("context", context), ("bytes", seen), ("gains", more[seen]),
                                    ("other", more[counts.argmin()])):
                    out[name].append(value)
            types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(out.values(), types)], [*out])

    return (grams.groupBy(F.substring("key", 1, 3).alias("context")).agg(F.collect_list(F.struct("key", "n")))
            .mapInArrow(gains, "context long, bytes array<long>, gains array<double>, other double"))


def score_texts(docs: DataFrame, training: DataFrame, frequent: int = 100_000, contexts: int = CONTEXTS) -> DataFrame:
    """``docs`` (``id``, ``text``) scored by a model of ``training`` (``text``).

    Returns ``id``, ``score`` (log10 probability of the text), ``n_tokens``,
    ``n_known``, ``train_tokens`` and ``base_score``: the baseline's log10
    probability, with one added to each word's count.  Null texts count as
    empty; every text has one end token.  Without training texts all bytes are
    equally likely and no token is known.  Each row is scored by itself, so
    repeated ids and texts are returned as often as given.  ``frequent`` words
    and ``contexts`` of three bytes are sent to the tasks, which changes no result.
    """
    spark = docs.sparkSession
    counts = materialise(corpus_counts(training.select("text")), "corpus-counts")
    grams = counts.where("kind = 'gram'").select("key", "n")
    words = counts.where("kind = 'word'").select("key", "n")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = {bytes(r[0]): r[1] for r in most_frequent(words, frequent).collect()}
    sent = spark.sparkContext.broadcast((*byte_model(frequent_grams(grams, contexts)), top))
    kind = docs.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table, known = sent.value
        index, first = context_rows(names), 256 + np.count_nonzero(names >= 1 << 24)
        logs = {word: log10(n + 1) for word, n in known.items()}
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            out: dict[str, list] = {x: [] for x in ("row", "score", "n_tokens", "n_known", "logs", "words", "times", "codes", "code_times")}
            for text in text_bytes(batch.column(1)):
                seen = Counter(text.lower().split())
                seen[END] = 1
                rare = [x for x in seen if x not in logs]
                times = [seen[x] for x in rare]
                total = seen.total()
                log, codes, code_times = text_score(text, index, table, first)
                for name, value in (("row", row), ("score", log), ("n_tokens", total),
                                    ("codes", codes), ("code_times", code_times),
                                    ("n_known", total - sum(times)), ("words", rare), ("times", times),
                                    ("logs", sum(logs[x] * n for x, n in seen.items() if x in logs))):
                    out[name].append(value)
                row += 1
            types = (pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()),
                     *[pa.list_(pa.int64())] * 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, t) for x, t in zip(out.values(), types))], ["id", *out])

    scored = materialise(docs.select("id", "text").mapInArrow(
        score, f"id {kind}, row long, score double, n_tokens long, n_known long, logs double, "
               "words array<binary>, times array<long>, codes array<long>, code_times array<long>"), "text-scores")
    rare = (scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("x"))
            .select("row", F.col("x.words").alias("key"), F.col("x.times").alias("times")))
    known = rare.join(words, "key").select(
        "row", F.col("times").alias("more"), (F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"), F.lit(0.0).alias("gain"))
    short = (scored.select("row", F.explode(F.arrays_zip("codes", "code_times")).alias("x"))
             .select("row", F.shiftright("x.codes", 8).alias("context"), F.col("x.codes").bitwiseAND(255).alias("byte"),
                     F.col("x.code_times").alias("times")))
    gain = F.coalesce(F.get("gains", (F.array_position("bytes", F.col("byte")) - 1).cast("int")), "other")
    gained = short.join(context_gains(grams, sent), "context").select(
        "row", F.lit(0).cast("long").alias("more"), F.lit(0.0).alias("more_logs"), (F.col("times") * gain).alias("gain"))
    found = known.union(gained).groupBy("row").agg(*[F.sum(x).alias(x) for x in ("more", "more_logs", "gain")])
    return scored.drop("words", "times", "codes", "code_times").join(found, "row", "left").select(
        "id", (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(size[0]).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
         - F.col("n_tokens") * log10(size[0] + size[1] + 1)).alias("base_score"))


def document_scores(spark: SparkSession, tables_path: str) -> DataFrame:
    """Score of every document under a model of the six sevenths that are not held out."""
    docs = read_table(spark, tables_path, "documents").select(F.col("doc_id").alias("id"), "text")
    held_out = id_remainder(F.col("id"), 7) == 2
    found = score_texts(docs, docs.where(~held_out))
    return found.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")
