"""License scan: word k-grams of every text vote for a diagonal of a known notice.

A notice is a list of words.  Each word pair of a text that also stands in a
notice is a vote for the difference of the two positions, its diagonal.
Votes on neighbouring diagonals merge into a span, so a notice with a word
more or less is still found.  A span counts if enough different places of the
notice occur in it and if the text's own words, compared one by one, follow the
notice.  Short phrases are notices that must match whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.llm.rolling import MOST_BYTES, running_sum, span_hashes
from freshet.llm.shared import stored
from freshet.sources.tables import read_table

#: Phrases that name a license, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences of standard notices, and the label of each.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software": "mit",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "Licensed under the Apache License, Version 2.0": "apache",
    "you may not use this file except in compliance with the License": "apache",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS basis, "
    "without warranties or conditions of any kind, either express or implied": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of "
    "merchantability or fitness for a particular purpose. See the GNU General Public License for more details": "gpl",
    "This work is licensed under the GNU General Public License version 3": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Licensed under CC BY": "cc",
    "Licensed under a Creative Commons Attribution": "cc",
}
#: Words of a k-gram.
GRAM = 2
#: A notice's k-gram takes part if one of its words has so many letters.
TELLING_LETTERS = 5
#: Diagonals that far apart can belong to one span.
DRIFT = 3
#: Share of a notice's telling k-grams, and of its words in their order, that a span must match.
MIN_COVERAGE = 0.7

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_IN_WORD = np.array([48 <= c <= 57 or 97 <= c <= 122 or c >= 128 for c in range(256)])
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text, all computed from one running sum over its bytes."""
    text = text.translate(_FOLD)
    found, at = [], 0
    while at < len(text):
        end = min(len(text), at + MOST_BYTES)
        if end < len(text):  # cut behind the slice's last gap; a longer word is cut where it stands
            gaps = [m.end() for m in _GAP.finditer(text, end - 4096, end)]
            end = gaps[-1] if gaps else end
        raw = np.frombuffer(text, np.uint8, end - at, at)
        inside = np.concatenate([[False], _IN_WORD[raw], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, stops = edges[::2], edges[1::2]
        hashes = span_hashes(running_sum(raw), starts, stops)
        if at and inside[1] and _IN_WORD[text[at - 1]]:  # the slice goes on with the last word
            found[-1][-1] = found[-1][-1:] * np.uint64(0xD6E8FEB86659FD93) + hashes[:1]
            hashes = hashes[1:]
        if len(hashes):
            found.append(hashes)
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def gram_hashes(text: bytes) -> np.ndarray:
    """A hash of each ``GRAM`` consecutive words."""
    words = word_hashes(text)
    total = np.zeros(max(0, len(words) - GRAM + 1), np.uint64)
    for i in range(GRAM):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : len(words) - GRAM + 1 + i]
        total ^= total >> np.uint64(32)
    return total.view(np.int64)


def words_of(text: bytes) -> list[bytes]:
    return [word for word in _GAP.split(text.translate(_FOLD)) if word]


def word_starts(text: bytes) -> np.ndarray:
    """The byte at which each word of a text starts."""
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(text), MOST_BYTES):
        first = max(0, at - 1)  # one byte more tells whether a word goes on from the last slice
        inside = _IN_WORD[np.frombuffer(text[first : at + MOST_BYTES].translate(_FOLD), np.uint8)]
        before = np.concatenate([[False], inside[:-1]])
        found.append(np.flatnonzero((inside & ~before)[at - first :]) + at)
    return np.concatenate(found)


def words_in_order(notice: list[bytes], words: list[bytes]) -> int:
    """How many words of a notice stand among ``words`` in the notice's order (their longest common subsequence).

    Bit i of ``missing`` is cleared once a longer subsequence ends at the notice's word i.
    """
    places: dict[bytes, int] = {}
    for i, word in enumerate(notice):
        places[word] = places.get(word, 0) | 1 << i
    whole = missing = (1 << len(notice)) - 1
    for word in words:
        hit = missing & places.get(word, 0)
        missing = ((missing + hit) | (missing - hit)) & whole
    return len(notice) - missing.bit_count()


def verified(texts: DataFrame, spans: DataFrame, notices: list[str]) -> DataFrame:
    """Those ``spans`` whose words follow their notice, with the lower of both shares as ``coverage``.

    ``texts`` has ``digest`` and ``text``; a span's ``low`` and ``high`` are its first and last diagonal.
    """
    known = [words_of(notice.encode()) for notice in notices]

    def run(batches):
        for batch in batches:
            rows = []
            for digest, text, found in zip(*(batch[name].to_pylist() for name in ("digest", "text", "spans"))):
                starts = np.append(word_starts(text), len(text))
                for span in found:
                    notice = known[span["notice"]]
                    first, last = (min(max(0, at), len(starts) - 1) for at in (span["low"], span["high"] + len(notice)))
                    share = words_in_order(notice, words_of(text[starts[first] : starts[last]])) / len(notice)
                    if share >= MIN_COVERAGE:
                        rows.append((digest, span["label"], span["start"], min(share, span["coverage"])))
            yield pa.RecordBatch.from_pylist([dict(zip(out.names, row)) for row in rows], out)

    out = pa.schema([("digest", pa.string()), ("label", pa.string()), ("start", pa.int64()), ("coverage", pa.float64())])
    per_text = spans.groupBy("digest").agg(F.collect_list(F.struct("notice", "label", "start", "coverage", "low", "high")).alias("spans"))
    per_text = stored(per_text, "license-candidates")  # of known size, so that Spark moves the texts only if it can't broadcast the spans
    own = texts.select("digest", F.col("text").cast("binary")).join(per_text, "digest")
    return own.mapInArrow(run, "digest string, label string, start long, coverage double")


def notice_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``(gram, notice, position, grams, phrase, label)``: a table as long as the notices themselves."""
    rows = []
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        words, phrase = words_of(text.encode()), number < len(phrases)
        grams = gram_hashes(text.encode()).tolist()
        telling = [i for i in range(len(grams)) if phrase or max(map(len, words[i : i + GRAM])) >= TELLING_LETTERS]
        rows += [(grams[i], number, i, len(telling), phrase, label) for i in telling]
    return spark.createDataFrame(rows, "gram long, notice int, position long, grams int, phrase boolean, label string")


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """The license notices of each text.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``n_words``,
    ``n_base`` (places where a phrase stands), ``first_word`` and
    ``last_word`` (the smallest and largest start of those, null without
    any), ``base_labels`` and ``labels`` (distinct, sorted, comma-joined;
    the second also holds the notices found) and ``score``, the best
    coverage of any span: the lower of the shares of its notice's k-grams and words that it holds.  A null text counts as empty.  Equal texts are
    judged once, so repeated rows and ids do no harm.
    """

    def run(batches):
        for batch in batches:
            grams = [gram_hashes(cell.as_py()) for cell in batch["text"]]
            ends = np.cumsum([0, *map(len, grams)])
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.LargeListArray.from_arrays(ends, np.concatenate(grams)).cast(pa.list_(pa.int64()))], ["digest", "grams"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.md5("text"))
    hashed = texts.select("digest", F.col("text").cast("binary")).mapInArrow(run, "digest string, grams array<long>")
    known = notice_grams(docs.sparkSession, phrases, notices)
    votes = (
        hashed.select("digest", F.posexplode("grams").alias("at", "gram")).join(F.broadcast(known), "gram")
        .select("digest", "notice", "phrase", "label", "grams", "position", F.col("at").cast("long").alias("at"), (F.col("at") - F.col("position")).alias("diagonal"))
        .distinct()
    )
    diagonals = votes.groupBy("digest", "notice", "phrase", "label", "grams", "diagonal").agg(
        F.array_sort(F.collect_set("position")).alias("positions"), F.min("at").alias("first")
    )
    diagonals = stored(diagonals, "license-diagonals")
    phrase_spans = diagonals.where("phrase and size(positions) = grams").select("digest", "phrase", "label", F.col("diagonal").alias("start"), F.lit(1.0).alias("coverage"))
    along = Window.partitionBy("digest", "notice").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT).cast("int"), F.lit(0))
    merged = (
        diagonals.where("not phrase").withColumn("apart", apart).withColumn("span", F.sum("apart").over(along))
        .groupBy("digest", "notice", "label", "grams", "span").agg(F.collect_set("positions").alias("positions"), F.min("first").alias("start"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
    )
    coverage = F.size(F.array_distinct(F.flatten("positions"))) / F.col("grams")
    likely = merged.select("digest", "notice", "label", "start", "low", "high", coverage.alias("coverage")).where(F.col("coverage") >= MIN_COVERAGE)
    notice_spans = verified(texts, likely, [*phrases, *notices]).select("digest", F.lit(False).alias("phrase"), "label", "start", "coverage")
    found = phrase_spans.union(notice_spans).groupBy("digest").agg(
        F.count_if("phrase").alias("n_base"),
        F.min(F.when(F.col("phrase"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"),
    )
    words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long")
    return texts.select("doc_id", "digest", words.alias("n_words")).join(stored(found, "license-spans"), "digest", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every text of the ``documents`` table."""
    return scan(read_table(spark, folder, "documents"))
