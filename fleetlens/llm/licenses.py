"""Finding licence notices by a positional index of their rare words.

A notice counts if its words that stand in place carry enough weight and those
of its key phrase are complete.  No notice can therefore be without the word of
its key phrase that fewest texts hold.  Wherever this word stands, it puts the
notice's template at a place in the text, and the words expected there are
compared.  Notices are found independently of what else a text holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import materialise, read_table, words_of

#: Phrases that mark a licence by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Licence notices as words: label, notice and the key phrase in it.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "hereby granted free"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("bsd", "released under the bsd license", "bsd license"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license version 2 0", "mozilla public license"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc0", "dedicated to the public domain under cc0", "public domain under cc0"),
    ("unlicense", "free and unencumbered software released into the public domain", "unencumbered software"),
]
#: Words of the notices that are too common to be looked up; every key phrase has others.
COMMON = set("a and any are by for free in into is of or person the this to under use version with without 0 2 3 4".split())


def _postings(spark: SparkSession) -> DataFrame:
    rows = []
    for number, (label, notice, key) in enumerate(NOTICES):
        words, needed = notice.split(), key.split()
        start = next(i for i in range(len(words)) if words[i:i + len(needed)] == needed)
        rows += [(number, label, i, word, start <= i < start + len(needed)) for i, word in enumerate(words)]
    return spark.createDataFrame(rows, "notice int, label string, at int, word string, needed boolean")


def find_licenses(docs: DataFrame, least: float = 0.6, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence phrases and notices of every row.

    Returns ``id``, ``n_words``, ``n_base`` (places where a phrase of
    ``PHRASES`` stands), ``first_word`` and ``last_word`` (the smallest and
    largest start of one, null without any), ``base_labels``, ``labels`` (with
    those of notices) and ``score``: 1 for a phrase, else the largest share of a
    notice's weight that was found, or 0.  Null texts have no words.  Repeated
    rows are returned as often as given.
    """
    spark = docs.sparkSession
    rare = sorted({w for _, notice, _ in NOTICES for w in notice.split()} - COMMON)
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                        words_of(F.col(text_column)).alias("words"))
    longest = max(len(notice.split()) for _, notice, _ in NOTICES)
    next_words = [F.slice("words", i, F.greatest(F.size("words"), F.lit(1))) for i in (1, 2, 3)]
    places = words.select("row", "id", F.size("words").cast("long").alias("n_words"), "words",
                          F.posexplode_outer(F.arrays_zip(*next_words)).alias("at", "w"))
    fields = places.schema["w"].dataType.names
    w = [F.col("w")[x] for x in fields]
    label = F.lit(None).cast("string")
    for phrase, name in PHRASES.items():
        label = F.when(reduce(lambda a, b: a & b, [x == y for x, y in zip(w, phrase.split())]), name).otherwise(label)
    found = materialise(
        places.select("row", "id", "n_words", "at", w[0].alias("word"), label.alias("phrase"), "words")
        .where(F.col("at").isNull() | (F.col("at") == 0) | F.col("phrase").isNotNull() | F.col("word").isin(rare))
        .select("row", "id", "n_words", "at", "word", "phrase",
                F.when(F.col("word").isin(rare), F.slice("words", F.greatest(F.col("at") + 2 - longest, F.lit(1)), 2 * longest))
                .alias("near")), "licence-words")

    base = found.groupBy("row", "id").agg(
        F.max("n_words").alias("n_words"), F.count("phrase").alias("n_base"),
        F.min(F.when(F.col("phrase").isNotNull(), F.col("at"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("phrase").isNotNull(), F.col("at"))).cast("long").alias("last_word"),
        F.collect_set("phrase").alias("base"))
    lookups = found.where(F.col("word").isin(rare))
    total = base.count()
    weights = (lookups.groupBy("word").agg(F.countDistinct("row").alias("texts"))
               .select("word", F.log(F.lit(total + 1.0) / F.col("texts")).alias("weight")))
    weighed = _postings(spark).join(weights, "word", "left").withColumn("weight", F.coalesce("weight", F.lit(0.1)))
    rarity = F.when(F.col("needed") & F.col("word").isin(rare), F.col("weight"))
    notices = weighed.groupBy("notice", "label").agg(
        F.collect_list(F.struct("at", "word", "needed", "weight")).alias("expected"), F.sum("weight").alias("whole"),
        F.max_by(F.struct("word", "at"), rarity).alias("anchor"))
    put = lookups.join(F.broadcast(notices.select("label", "expected", "whole", F.col("anchor.word").alias("word"),
                                                  F.col("anchor.at").alias("there"))), "word")
    begin = F.greatest(F.col("at") + 1 - longest, F.lit(0))  # the first of the words kept beside each place
    stands = lambda x: F.get("near", F.col("at") - F.col("there") + x["at"] - begin).eqNullSafe(x["word"])
    share = F.aggregate("expected", F.lit(0.0), lambda sum_, x: sum_ + F.when(stands(x), x["weight"]).otherwise(0.0)) / F.col("whole")
    kept = (put.where(F.forall("expected", lambda x: ~x["needed"] | stands(x))).withColumn("share", share)
            .where(F.col("share") >= least).groupBy("row")
            .agg(F.collect_set("label").alias("more"), F.max("share").alias("share")))
    none = F.array().cast("array<string>")
    joined = lambda x: F.array_join(F.array_sort(x), ",")
    return base.join(kept, "row", "left").select(
        "id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
        joined(F.array_union("base", F.coalesce("more", none))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.least(F.coalesce("share", F.lit(0.0)), F.lit(1.0))).alias("score"))


def document_licenses(spark: SparkSession, tables_path: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return find_licenses(read_table(spark, tables_path, "documents")).withColumnRenamed("id", "doc_id")
