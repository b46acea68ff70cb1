"""Packing documents into training sequences with a controlled mixture of sources.

Documents are encoded once and dealt into parts of a few million tokens.
Within a part, deficit round-robin over one queue per source decides whose
tokens come next: each window of tokens credits every source with its target
share, and a source sends while its credit lasts.  A part starts with the
credit that the parts before it left.  What remains at the end of a part goes
into sequences whose lengths are powers of two, so no padding is needed.
"""

from __future__ import annotations

import os
import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.llm.shared import stored
from freshet.llm.tokens import load_encoding
from freshet.sources.tables import read_table

WINDOW = 1024
END = 0
#: Tokens that one task packs, on average.
PART_TOKENS = 2_000_000
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def encode(docs: DataFrame, tokenizers: str, window: int = WINDOW) -> DataFrame:
    """Each document's ids and a closing id, in chunks of at most ``window``: ``doc_id, source, start, doc_tokens, length, ids``."""

    def run(batches):
        encoding = load_encoding(tokenizers)
        for batch in batches:
            owner, starts, totals, chunks = [], [], [], []
            for i, cell in enumerate(batch["text"]):
                ids = np.append(encoding.encode_to_numpy(cell.as_py() or "", allowed_special="all"), END).astype("<u2")
                for start in range(0, len(ids), window):
                    owner.append(i)
                    starts.append(start)
                    totals.append(len(ids))
                    chunks.append(ids[start : start + window].tobytes())
            of = pa.array(owner, pa.int32())
            lengths = pa.array([len(c) // 2 for c in chunks], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(of), batch["source"].take(of), pa.array(starts, pa.int64()), pa.array(totals, pa.int64()), lengths, pa.array(chunks, pa.binary())],
                ["doc_id", "source", "start", "doc_tokens", "length", "ids"],
            )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    return columns.mapInArrow(run, "doc_id long, source string, start long, doc_tokens long, length long, ids binary")


def round_robin(lengths: list[int], sources: list, shares: dict, credit: dict, window: int = WINDOW) -> list[int]:
    """The order in which chunks are sent; ``credit`` holds each source's tokens owed at the start and at the end."""
    queues: dict = {}
    for i, source in enumerate(sources):
        queues.setdefault(source, deque()).append(i)
    order: list[int] = []
    while queues:  # one round credits the sources with a window of tokens
        total = sum(shares[s] for s in queues)
        for source in list(queues):
            queue = queues[source]
            credit[source] += window * (shares[source] / total if total else 1 / len(queues))
            while queue and lengths[queue[0]] <= credit[source]:
                credit[source] -= lengths[queue[0]]
                order.append(queue.popleft())
            if not queue:
                del queues[source]
    return order


def sequence_lengths(tokens: int, window: int = WINDOW) -> list[int]:
    """Full windows, then one power of two for each bit of the rest."""
    rest = tokens % window
    return [window] * (tokens // window) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def opening_credits(loads: DataFrame, share: Column) -> DataFrame:
    """``(part, source, share, credit)``: the tokens each source is owed when a part starts.

    That is its share of all earlier parts, with or without tokens of its own,
    minus what it had in them.  ``loads`` has the ``tokens`` of each source in
    each part.  The running size needs one task, which sees one row per part.
    """
    earlier = (Window.unboundedPreceding, -1)
    sizes = loads.groupBy("part").agg(F.sum("tokens").alias("size"))
    before = sizes.select("part", F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    own = F.coalesce(F.sum("tokens").over(Window.partitionBy("source").orderBy("part").rowsBetween(*earlier)), F.lit(0))
    return loads.join(before, "part").withColumn("share", share).select("part", "source", "share", (F.col("share") * F.col("before") - own).alias("credit"))


def pack(docs: DataFrame, tokenizers: str, weights: dict | None = None, window: int = WINDOW) -> DataFrame:
    """Where each piece of each document goes: see ``PIECE`` for the columns.

    ``docs`` has ``doc_id``, ``source`` and ``text``; a null or empty text is
    just its closing id, and rows without a source share a queue.  ``weights``
    sets the sources' target shares while they last; by default each source
    is spread evenly over the whole output.  Repeated rows are packed each.
    ``start`` counts the document's ids before the piece and ``offset`` the
    sequence's; ``sequence_id`` is unique but not dense.
    """
    chunks = stored(encode(docs, tokenizers, window), "token-chunks")
    total = chunks.agg(F.sum("length")).first()[0] or 0
    parts = max(1, -(-total // PART_TOKENS))
    chunks = chunks.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "doc_tokens", "source"), F.lit(parts)).cast("int"))
    loads = chunks.groupBy("part", "source").agg(F.sum("length").alias("tokens"))
    if weights is None:
        share = F.sum("tokens").over(Window.partitionBy("source")) / total
    else:
        named = [F.when(F.col("source").eqNullSafe(F.lit(s)), F.lit(w / sum(weights.values()))) for s, w in weights.items()]
        share = F.coalesce(*named, F.lit(0.0))
    rows = chunks.unionByName(opening_credits(loads, share), allowMissingColumns=True)

    def run(batches):
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        part, known = table["part"][0].as_py(), table["ids"].is_null().to_numpy()
        heads, table = table.filter(pa.array(known)), table.filter(pa.array(~known))
        names = heads["source"].to_pylist()
        shares, credit = (dict(zip(names, heads[c].to_pylist(), strict=True)) for c in ("share", "credit"))
        lengths = table["length"].to_pylist()
        order = round_robin(lengths, table["source"].to_pylist(), shares, credit, window)
        ids, docs_of, starts, totals = table["ids"], *(table[c].to_pylist() for c in ("doc_id", "start", "doc_tokens"))
        ends, out, number, offset = sequence_lengths(sum(lengths), window), [], 0, 0
        for i in order:
            chunk, at = np.frombuffer(ids[i].as_buffer(), "<u2").astype("<u4"), 0
            while at < len(chunk):
                n = min(len(chunk) - at, ends[number] - offset)
                out.append((docs_of[i], starts[i] + at, n, zlib.crc32(chunk[at : at + n].tobytes()), totals[i], (part << 32) + number, offset))
                at, offset = at + n, offset + n
                if offset == ends[number]:
                    number, offset = number + 1, 0
        names = [field.split()[0] for field in PIECE.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names)

    return rows.repartitionById(parts, "part").mapInArrow(run, PIECE)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of at most 1,024 tokens."""
    return pack(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
