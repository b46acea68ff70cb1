"""Removal of long byte strings that occur more than once, by sharded suffix arrays.

Two equal strings of ``length`` bytes have their smallest k-gram hash, their
anchor, at the same place.  Every text is cut into pieces, runs of start positions with one
anchor, and an anchor found once rules its piece out.  The other pieces meet
in shards by anchor.  Each shard's suffix array is built by induced sorting,
and common prefixes in text order tell which starts repeat.  A piece that
stands in several places repeats as a whole and is sorted once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.rolling import MOST_BYTES, running_sum, span_hashes
from freshet.llm.shared import stored
from freshet.llm.suffix_array import repeats, suffix_array
from freshet.sources.tables import read_table

LENGTH = 400
#: Bytes of a k-gram that can be an anchor.
GRAM = 64
_PLACE_BITS = MOST_BYTES.bit_length()
#: Bytes of text in a shard, on average.
SHARD_BYTES = 1_500_000
#: Different pieces of one anchor that still make a shard of ordinary size, at some 600 bytes each.
#: An anchor with more has its strings counted by their hashes, over all tasks.
SHARD_PIECES = 4_096

_ROW = "_doc long, _check long"
#: A text's row: its id, and a hash that tells rows with one id apart.
_KEYS = ["_doc", "_check"]


def _row_keys(id_column: str, text: str) -> list[Column]:
    return [F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("_doc"), F.xxhash64(text).alias("_check")]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` consecutive values, from running lows of aligned blocks."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[: len(values) - width + 1], forward[width - 1 : len(values)])


def pieces(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """The pieces of a text: anchor, content hash, first start and number of starts of each."""
    found = [(np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2]
    gram = min(GRAM, length)
    for at in range(0, len(text) - length + 1, MOST_BYTES - length):
        raw = np.frombuffer(text, np.uint8, min(MOST_BYTES - 1, len(text) - at), at)
        total = running_sum(raw)
        hashes = span_hashes(total, slice(0, len(total) - gram), slice(gram, None))
        place = np.uint64((1 << _PLACE_BITS) - 1)  # the lowest bits make the leftmost of equal hashes the anchor
        lowest = _lowest((hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), length - gram + 1) & place
        first = np.append(0, np.flatnonzero(lowest[1:] != lowest[:-1]) + 1)
        starts = np.diff(first, append=len(lowest))
        found.append((hashes[lowest[first].astype(np.int64)], span_hashes(total, first, first + starts + length - 1), first + at, starts))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _cut(length: int):
    """The different pieces of each text with the places where they start; a text that repeats one line has few."""

    def run(batches):
        for batch in batches:
            cut = [pieces(cell.as_py(), length) for cell in batch["text"]]
            owner = pa.array(np.repeat(np.arange(len(cut)), [len(c[0]) for c in cut]))
            anchor, content, start, starts = (np.concatenate(column).view(np.int64) for column in zip(*cut, strict=True))
            columns = [owner, *map(pa.array, (anchor, content, starts, start))]
            found = pa.table(columns, ["owner", "anchor", "content", "starts", "start"])
            found = found.group_by(["owner", "anchor", "content", "starts"]).aggregate([("start", "list")]).combine_chunks()
            owner, *columns = (found[c].combine_chunks() for c in ("owner", "anchor", "content", "starts", "start_list"))
            names = ["_doc", "_check", "anchor", "content", "starts", "places"]
            yield pa.RecordBatch.from_arrays([batch["_doc"].take(owner), batch["_check"].take(owner), *columns], names)

    return run


def _with_text(length: int):
    """Each piece of a text with its bytes."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own = row["pieces"]
                for at in range(0, len(own), 1000):
                    part = own[at : at + 1000]
                    data = [row["text"][p["start"] : p["start"] + p["starts"] + length - 1] for p in part]
                    columns = [[p[c] for p in part] for c in ("anchor", "start", "starts", "copies")]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row[c]] * len(part), pa.int64()) for c in _KEYS] + [pa.array(c, pa.int64()) for c in columns] + [pa.array(data, pa.binary())],
                        ["_doc", "_check", "anchor", "start", "starts", "copies", "data"],
                    )

    return run


def _shard_repeats(length: int):
    """The spans of a shard's pieces that repeat in another place."""

    def run(batches):
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        data = table["data"].to_pylist()
        starts, copies = table["starts"].to_numpy(), table["copies"].to_numpy()
        text = np.frombuffer(b"".join(data), np.uint8)
        begin = np.cumsum([0, *map(len, data)])[:-1]
        del data
        own = np.zeros(len(text) + 1, np.int8)
        np.add.at(own, begin, 1)
        np.add.at(own, begin + starts, -1)
        own = np.cumsum(own, dtype=np.int8).astype(bool)
        order = suffix_array(text, length)
        order = order[own[order]]
        same = np.flatnonzero(repeats(text, order, length))
        again = np.zeros(len(text) + 1, np.int8)
        again[order[same]] = again[order[same - 1]] = 1
        piece = np.searchsorted(begin, np.arange(len(text)), "right") - 1
        again[:-1] *= copies[piece] == 1
        edges = np.flatnonzero(np.diff(again, prepend=0))
        first, last = edges[::2], edges[1::2]
        at = piece[first]
        shift = table["start"].to_numpy()[at] - begin[at]
        yield pa.RecordBatch.from_arrays(
            [table["_doc"].take(pa.array(at)).combine_chunks(), table["_check"].take(pa.array(at)).combine_chunks(), pa.array(first + shift), pa.array(last - 1 + shift + length)],
            ["_doc", "_check", "begin", "end"],
        )

    return run


def _strings(length: int):
    """Two hashes of every string that starts in a piece."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                raw, n = np.frombuffer(row["data"], np.uint8), row["starts"]
                for at in range(0, n, MOST_BYTES // 2):
                    m = min(n - at, MOST_BYTES // 2)
                    at_once = np.arange(m)
                    one = span_hashes(running_sum(raw[at : at + m + length - 1]), at_once, at_once + length)
                    two = span_hashes(running_sum(raw[at : at + m + length - 1] ^ np.uint8(0x5A)), at_once, at_once + length)
                    ids = [pa.array(np.full(m, row[c], np.int64)) for c in _KEYS]
                    yield pa.RecordBatch.from_arrays([*ids, *(pa.array(h.view(np.int64)) for h in (one, two)), pa.array(at_once + at + row["start"])], ["_doc", "_check", "one", "two", "begin"])

    return run


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(_doc, _check, _spans)``: the spans of each text (``_doc, _check, text`` as bytes) covered by repeated strings."""
    span = f"{_ROW}, begin long, end long"
    long = texts.where(F.octet_length("text") >= length)
    rows = stored(long.mapInArrow(_cut(length), f"{_ROW}, anchor long, content long, starts long, places array<long>"), "pieces")
    common = rows.groupBy("anchor").agg(F.sum(F.size("places")).alias("places")).where("places > 1").select("anchor")
    rows = stored(rows.join(common, "anchor"), "anchored-pieces")
    same = ["anchor", "content", "starts"]
    classes = rows.groupBy(*same).agg(F.sum(F.size("places")).alias("copies"), F.min(F.struct("_doc", "_check", F.array_min("places").alias("start"))).alias("at"))
    rivals = classes.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    contested = stored(classes.join(rivals, "anchor").select("at.*", "anchor", "starts", "copies", "rivals"), "contested-pieces")
    by_text = contested.groupBy(*_KEYS).agg(F.collect_list(F.struct("anchor", "start", "starts", "copies")).alias("pieces"))
    with_text = f"{_ROW}, anchor long, start long, starts long, copies long, data binary"
    found = long.join(by_text, _KEYS).mapInArrow(_with_text(length), with_text)
    crowded = contested.where(F.col("rivals") > SHARD_PIECES).select("anchor").distinct()
    size = contested.where(F.col("rivals") <= SHARD_PIECES).agg(F.sum(F.col("starts") + length)).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    found = stored(found.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)).cast("int")), "piece-texts")
    sorted_ones = found.join(crowded, "anchor", "left_anti").select(*found.columns).repartitionById(shards, "shard").mapInArrow(_shard_repeats(length), span)
    strings = found.join(crowded, "anchor", "left_semi").select(*found.columns).mapInArrow(_strings(length), f"{_ROW}, one long, two long, begin long")
    twice = strings.groupBy("one", "two").count().where("count > 1").select("one", "two")
    counted = strings.join(twice, ["one", "two"]).select(*_KEYS, "begin", (F.col("begin") + length).alias("end"))
    whole = rows.join(classes.where("copies > 1").select(*same), same).select(*_KEYS, "starts", F.explode("places").alias("start")).select(
        *_KEYS, F.col("start").alias("begin"), (F.col("start") + F.col("starts") + length - 1).alias("end")
    )
    return whole.union(sorted_ones).union(counted).groupBy(*_KEYS).agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("_spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping or touching spans, in order, as maximal runs."""
    runs: list[tuple[int, int]] = []
    for span in spans or ():
        if runs and span["begin"] <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], span["end"])
        else:
            runs.append((span["begin"], span["end"]))
    return runs


def kept_bytes(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for run in runs for edge in run), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _joined(docs: DataFrame, length: int) -> DataFrame:
    texts = docs.select(*docs.columns, *_row_keys("doc_id", "text"))
    spans = stored(repeated_spans(texts.select(*_KEYS, F.col("text").cast("binary").alias("text")), length), "repeated-spans")
    return texts.join(spans, _KEYS, "left")


def removal_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What removing repeated strings does to each text.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else in ``docs`` (``doc_id``, ``text``), its own text included.
    Returns one row per row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256`` of what is left.
    Null texts count as empty; repeated rows repeat each other's text.
    """

    def run(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["_spans"], strict=True):
                raw = text.as_py()
                runs = merged(spans.as_py())
                out.append((len(raw), sum(b - a for a, b in runs), len(runs), hashlib.sha256(kept_bytes(raw, runs)).hexdigest()))
            columns = zip(*out, strict=True) if out else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, kind) for c, kind in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    joined = _joined(texts, length).select("doc_id", F.col("text").cast("binary").alias("text"), "_spans")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; a character that is partly covered stays.

    All other columns pass unchanged and null texts stay null.
    """

    def run(batches):
        for batch in batches:
            texts = []
            for text, spans in zip(batch["text"], batch["_spans"], strict=True):
                if not spans.is_valid:
                    texts.append(text.as_py())
                    continue
                raw = text.as_py().encode()
                runs = []
                for a, b in merged(spans.as_py()):
                    while a < len(raw) and raw[a] & 0xC0 == 0x80:
                        a += 1
                    while b < len(raw) and raw[b] & 0xC0 == 0x80:
                        b -= 1
                    runs.append((a, max(a, b)))
                texts.append(kept_bytes(raw, runs).decode())
            at = batch.schema.get_field_index("text")
            columns = [*batch.columns]
            columns[at] = pa.array(texts, pa.string())
            keep = [i for i, name in enumerate(batch.schema.names) if name != "_spans"]
            yield pa.RecordBatch.from_arrays([columns[i] for i in keep], [batch.schema.names[i] for i in keep])

    return _joined(docs, length).drop(*_KEYS).select(*docs.columns, "_spans").mapInArrow(run, docs.schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated strings of 400 bytes in the whole ``documents`` table."""
    return removal_report(read_table(spark, folder, "documents"))
