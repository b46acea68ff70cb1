"""Phrases whose words stand together more often than chance, by multikey quicksort.

A word's suffix is what follows it in its piece of text.  Suffixes are cut to the
longest phrase length and sent to shards by their two leading words, equal ones of
one slice of text as a single row with a count.  A shard sorts its suffixes
with three-way partitions, one word after the other: the weight of an equal
partition is the count of the phrase it stands for, and partitions below the
least count are abandoned unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freshet.llm.shared import stored
from freshet.sources.tables import read_table

MIN_COUNT = 10
MOST_WORDS = 3
TOP = 2000
#: A phrase goes if a longer one that holds it has this share of its count, in percent.
PART_OF_LONGER = 50
#: Bytes of text whose suffixes are combined before they are sent.
SLICE_BYTES = 16_000_000
#: Bytes of text per shard, on average.
SHARD_BYTES = 16_000_000
#: Partitions of up to so many suffixes are sorted at once instead of being split further.
SMALL = 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_GAPS = _BREAKS.copy()
_GAPS[[32, 9]] = True


def slices(texts: list[str], most: int = SLICE_BYTES) -> Iterator[np.ndarray]:
    """Lower-cased bytes of the texts, a break behind each, in slices that end at a break."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1]) + 1
        if size >= most:
            yield from _cut(held, most)
            held, size = [], 0
    if held:
        yield from _cut(held, most)


def _cut(held: list[bytes], most: int) -> Iterator[np.ndarray]:
    data = _LOWER[np.frombuffer(b"\n".join([*held, b""]), np.uint8)]
    start = 0
    while start < len(data):
        stop = len(data)
        if stop - start > 2 * most:
            ahead = np.flatnonzero(_BREAKS[data[start + most : start + 2 * most]])
            stop = start + most + int(ahead[0]) + 1 if len(ahead) else start + most + int(np.flatnonzero(_BREAKS[data[start + most :]])[0]) + 1
        yield data[start:stop]
        start = stop


def words(data: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of a slice, each word's number among them, and the number of its piece."""
    gap = _GAPS[data]
    inside = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]]).astype(np.int8)))
    starts, ends = inside[::2], inside[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = pa.py_buffer(data[~gap].tobytes())
    each = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.tobytes()), letters]).dictionary_encode()
    piece = np.cumsum(_BREAKS[data], dtype=np.int32)[starts]
    return each.dictionary, each.indices.to_numpy(zero_copy_only=False).astype(np.int64), piece


def suffixes(number: np.ndarray, piece: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Different suffixes of at least two words, cut to ``length``, with their counts; 0 stands for no word.

    Numbers count from 1.  Single words follow as suffixes of their own that
    stand for all their places.
    """
    rows = np.zeros((length, len(number)), np.int64)
    rows[0] = number + 1
    for k in range(1, length):
        same = piece[k:] == piece[:-k]
        rows[k, :-k][same] = rows[0, k:][same]
    rows = rows[:, rows[1] > 0]
    bits = int(number.max(initial=0) + 1).bit_length()
    if bits * length < 64:
        packed = reduce(lambda key, row: key << bits | row, rows)
        packed, counts = np.unique(packed, return_counts=True)
        rows = np.stack([packed >> bits * (length - 1 - k) & (1 << bits) - 1 for k in range(length)])
    else:
        rows, counts = np.unique(rows, axis=1, return_counts=True)
    single = np.bincount(number)
    alone = np.zeros((length, len(single)), np.int64)
    alone[0] = np.arange(1, len(single) + 1)
    return np.concatenate([rows, alone], 1), np.concatenate([counts, single])


def _routed(length: int, shards: int):
    """A slice's suffixes, dealt to shards by their leading words, with the words they use."""

    def run(batches):
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for k, lang in enumerate(langs.dictionary):
                own = batch["text"].filter(pa.array(langs.indices.to_numpy(zero_copy_only=False) == k))
                for data in slices(own.to_pylist()):
                    different, number, piece = words(data)
                    if len(number):
                        yield from _shards(lang.as_py(), different, *suffixes(number, piece, length), shards)

    return run


def _shards(lang: str, different: pa.Array, rows: np.ndarray, counts: np.ndarray, shards: int) -> Iterator[pa.RecordBatch]:
    # The same word must meet itself in one shard, so its hash comes from its bytes.
    hashes = np.concatenate([np.zeros(1, np.uint64), _hashes(different)])
    shard = (_mixed(hashes[rows[0]] * np.uint64(3) + hashes[rows[1]]) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1))
    for k in np.flatnonzero(np.diff(edges)):
        at = order[edges[k] : edges[k + 1]]
        part = rows[:, at]
        used = np.zeros(len(different) + 1, bool)
        used[part] = True
        used[0] = True
        short = np.cumsum(used) - 1
        own = different.take(pa.array(np.flatnonzero(used[1:])))
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(k)], pa.int32()), pa.array([lang]), pa.array([b" ".join(own.to_pylist())]),
             pa.array([short[part].astype(np.int32).tobytes()]), pa.array([counts[at].astype(np.int64).tobytes()])],
            ["shard", "lang", "words", "suffixes", "counts"],
        )


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit keys."""
    keys = (keys ^ keys >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ keys >> np.uint64(29)


def _hashes(different: pa.Array) -> np.ndarray:
    """A hash of each word's bytes: a polynomial over their running sum, taken between its ends."""
    offsets = np.frombuffer(different.buffers()[1], np.int32)[different.offset : different.offset + len(different) + 1].astype(np.int64)
    letters = np.frombuffer(different.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    offsets = offsets - offsets[0]
    place = np.arange(len(letters)) - np.repeat(offsets[:-1], np.diff(offsets))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed((letters + np.uint64(1)) * np.uint64(1_000_003) + place.astype(np.uint64)))])
    return _mixed(total[offsets[1:]] - total[offsets[:-1]])


def frequent(rows: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of a shard that occur ``least`` times or more: blocks of their words and counts.

    ``rows`` holds a suffix per column.  Pointers to them are split around a
    word into smaller, equal and larger ones; the equal ones go on with their next word.
    """
    length = len(rows)
    todo = [(np.arange(rows.shape[1]), 0)]
    while todo:
        at, depth = todo.pop()
        if counts[at].sum() < least:
            continue
        if len(at) <= SMALL:
            yield from _sorted(rows[:, at], counts[at], depth, least)
            continue
        key = rows[depth, at]
        pivot = np.sort(key[:: max(1, len(key) // 101)])[: 101][min(50, len(key) // 2)]
        equal = at[key == pivot]
        todo += [(at[key < pivot], depth), (at[key > pivot], depth)]
        if not len(equal):
            continue
        if pivot == 0:  # the phrase ended before this word; only single words are counted by such suffixes
            if depth == 1:
                yield _phrase(rows, equal, 1, counts[equal].sum(), least, length)
            continue
        if depth:
            yield _phrase(rows, equal, depth + 1, counts[equal].sum(), least, length)
        if depth + 1 < length:
            todo.append((equal, depth + 1))


def _phrase(rows: np.ndarray, at: np.ndarray, size: int, count: int, least: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    phrase = np.zeros((length, 1), np.int64)
    phrase[:size, 0] = rows[:size, at[0]]
    enough = int(count >= least)
    return phrase[:, :enough], np.array([count][:enough], np.int64)


def _sorted(rows: np.ndarray, counts: np.ndarray, depth: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same for a small partition that agrees on ``depth`` words: one sort, then runs of equal words."""
    order = np.lexsort(rows[depth:][::-1])
    rows, counts = rows[:, order], counts[order]
    changed = np.zeros(rows.shape[1], bool)
    changed[0] = True
    for size in range(depth + 1, len(rows) + 1):
        changed[1:] |= rows[size - 1, 1:] != rows[size - 1, :-1]
        first = np.flatnonzero(changed)
        weight = np.add.reduceat(counts, first)
        phrase = rows[:, first].copy()
        phrase[size:] = 0
        # A word alone is counted by its own suffix, which has no second word.
        good = (weight >= least) & (phrase[size - 1] > 0) & (size > 1)
        yield phrase[:, good], weight[good]
        if size == 2:
            alone = (weight >= least) & (phrase[1] == 0)
            yield phrase[:, alone], weight[alone]


def _counted(length: int, least: int):
    """The frequent phrases of each shard, and the number of all words as the count of the empty phrase."""

    def run(batches):
        kept = list(batches)
        if not kept:
            return
        table = pa.Table.from_batches(kept)
        for lang in table["lang"].unique():
            own = table.filter(pa.array([x == lang for x in table["lang"]]))
            lists = [np.array([b"", *cell.as_py().split(b" ")], object) for cell in own["words"]]
            every = pa.array(np.concatenate(lists), pa.binary()).dictionary_encode()
            number = every.indices.to_numpy().astype(np.int64)
            start = np.cumsum([0, *map(len, lists)])
            del lists
            rows = np.concatenate(
                [number[s:][np.frombuffer(cell.as_py(), np.int32)].reshape(length, -1) for s, cell in zip(start[:-1], own["suffixes"], strict=True)], 1
            )
            counts = np.frombuffer(b"".join(cell.as_py() for cell in own["counts"]), np.int64)
            found = [*frequent(rows, counts, least)]
            phrases = np.concatenate([f[0] for f in found], 1) if found else np.zeros((length, 0), np.int64)
            counted = np.concatenate([[counts[rows[1] == 0].sum()], *(f[1] for f in found)]).astype(np.int64)
            spelled = every.dictionary.cast(pa.string())
            parts = [spelled.take(pa.array(np.append(0, row))).to_pylist() for row in phrases]
            texts = [[w for w in phrase if w] for phrase in zip(*parts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()] * len(texts), pa.string()), pa.array(texts, pa.list_(pa.string())), pa.array(counted)], ["lang", "words", "f"]
            )

    return run


def phrase_counts(docs: DataFrame, length: int = MOST_WORDS, least: int = MIN_COUNT) -> DataFrame:
    """``(lang, words, f)``: phrases of up to ``length`` words found ``least`` times or more.

    The empty phrase has the number of all words of its language; there may be several such rows to add up.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    routed = texts.mapInArrow(_routed(length, shards), "shard int, lang string, words binary, suffixes binary, counts binary")
    return routed.repartitionById(shards, "shard").mapInArrow(_counted(length, least), "lang string, words array<string>, f long")


def _joined(words_: Column) -> Column:
    return F.array_join(words_, " ")


def collocations(docs: DataFrame, length: int = MOST_WORDS, least: int = MIN_COUNT, top: int = TOP,
                 part_of_longer: int = PART_OF_LONGER) -> DataFrame:
    """The phrases of each language that hold together best.

    ``docs`` has ``text`` and ``lang``.  A-Z are lower-cased, phrases don't cross
    the marks ``. , ; : ! ?`` or line ends, and words are parted by spaces and tabs.
    A null text is empty and a null language is ``und``; repeated rows count each time.

    A phrase of two or more words that occurs ``a >= least`` times is cut where
    ``a * a / (l * r)`` is least, ``l`` and ``r`` being the counts of the two parts.
    Phrases that mostly stand inside a longer one are left out.  Returns the
    first ``top`` of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score`` in millionths.
    """
    counts = stored(phrase_counts(docs, length, least), "phrase-counts")
    phrases = counts.where(F.size("words") > 0).select("lang", "words", _joined(F.col("words")).alias("phrase"), F.size("words").alias("size"), "f")
    candidates = phrases.where("size > 1")
    total = counts.where(F.size("words") == 0).groupBy("lang").agg(F.sum("f").alias("n"))

    def inner(row_words: Column, size: Column) -> Column:
        """All parts of a phrase with two words or more, but for itself."""
        spans = [(start, many) for many in range(2, length) for start in range(1, length - many + 2)]
        parts = [F.when((start + many - 1 <= size) & (many < size), _joined(F.slice(row_words, start, many))) for start, many in spans]
        return F.array_compact(F.array(*parts)) if parts else F.array().cast("array<string>")

    longer = candidates.where("size > 2").select("lang", F.explode(inner(F.col("words"), F.col("size"))).alias("phrase"), "f")
    longer = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longest"))
    kept = candidates.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("longest") * 100 < F.col("f") * part_of_longer, F.lit(True)))

    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), _joined(F.slice("words", F.lit(1), k)).alias("first"), _joined(F.slice("words", k + 1, F.col("size") - k)).alias("rest")))).alias("cut"))
    parts = phrases.select("lang", F.col("phrase").alias("_part"), F.col("f").alias("_f"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.withColumn("_part", F.col(f"cut.{side}")).join(parts, ["lang", "_part"]).withColumnRenamed("_f", name).drop("_part")
    # Products of three counts pass 64 bits, so they are whole decimals, and `div` drops the fraction exactly.
    score = F.expr("cast(1000000 * cast(a as decimal(14, 0)) * cast(a as decimal(14, 0)) div (cast(l as decimal(14, 0)) * cast(r as decimal(14, 0))) as long)")
    least_cut = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut.k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = least_cut.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the whole ``documents`` table."""
    return collocations(read_table(spark, folder, "documents"))
