"""SimHash near-duplicate detection: fingerprints linked through BK-trees.

A document's fingerprint has a bit set where over half of its shingle hashes
do.  Fingerprints within a few bits of each other agree on at least two of
six blocks of bits, so each pair of blocks deals the distinct fingerprints
into buckets, and every bucket is searched with a BK-tree.  A bucket reports
a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.shared import components, in_blocks, sorted_runs, stored
from freshet.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Bytes of a text that are split into words at a time.
SLICE_BYTES = 1 << 22
_GAP = re.compile(rb"[ \t-\r]")


def word_slices(text: bytes, size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The white-space separated words of a text, some megabytes at a time."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + size)
        end = gap.start() if gap else len(text)
        yield text[at:end].split()
        at = end


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    ones, total, held = np.zeros(64, np.int64), 0, []
    for part in word_slices((text or b"").lower()):
        held += part
        if len(held) >= words:
            hashes = _shingle_hashes(held, words)
            ones += _ones(hashes)
            total += len(hashes)
            held = held[len(held) - words + 1 :]
    if not total and held:
        ones, total = _ones(_shingle_hashes(held, len(held))), 1
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def _shingle_hashes(held: list[bytes], words: int) -> np.ndarray:
    joined = b" ".join(held)
    ends = np.cumsum(np.fromiter(map(len, held), np.int64, len(held)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: len(held) - words + 1]
    spans = map(slice, starts.tolist(), (ends[words - 1 :] - 1).tolist())
    return np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(42)), np.uint64, len(starts))


def _ones(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set."""
    total = np.zeros(64, np.int64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    whole = len(bits) // 255 * 255
    if whole:
        total += bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
    return total + bits[whole:].sum(0, dtype=np.uint8)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` per row of ``docs``; ``bits`` holds the fingerprint as a signed long."""

    def run(batches):
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), words) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, bits long")


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance from child to parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        at, n = 0, len(self.values)
        self.values.append(value)
        self.children.append({})
        while n:
            to = self.children[at].setdefault((self.values[at] ^ value).bit_count(), n)
            if to == n:
                return
            at = to

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Positions of the fingerprints within ``radius``; only edges that can lead to one are followed."""
        todo = [0] if self.values else []
        while todo:
            at = todo.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                yield at
            todo += [to for edge, to in self.children[at].items() if abs(edge - distance) <= radius]


def band_masks(radius: int, spare: int = 2) -> list[int]:
    """Bit masks of which one at least is untouched by any ``radius`` changed bits.

    The 64 bits are cut into ``radius + spare`` blocks; each mask joins ``spare`` of them.
    """
    edges = [64 * i // (radius + spare) for i in range(radius + spare + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, spare)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _bucket_links(radius: int):
    def links(batches):
        for group in sorted_runs(batches, ["band", "key", "left", "right"]):
            ids = group["id"].to_pylist()
            values = group["bits"].to_numpy().view(np.uint64).tolist()
            own, left, right = group["own"].to_pylist(), group["left"][0].as_py(), group["right"][0].as_py()
            parent = list(range(len(ids)))

            def root(i: int, parent=parent) -> int:
                while parent[i] != i:
                    parent[i] = i = parent[parent[i]]
                return i

            tree, placed = BKTree(), []
            order = sorted(range(len(ids)), key=lambda i, own=own, left=left: own[i] != left)
            for i in order:
                if left == right or own[i] == right:
                    for j in tree.near(values[i], radius):
                        a, b = root(i), root(placed[j])
                        if a != b:
                            parent[a] = b
                            yield ids[i], ids[placed[j]]
                if own[i] == left:
                    tree.add(values[i])
                    placed.append(i)

    def run(batches):
        for found in batched(links(batches), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found, strict=True)], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable over fingerprints that
    differ in at most ``radius`` bits.  A null or blank text has fingerprint
    zero and links like any other; repeated rows link with each other; a row
    without a doc_id gets the group of its fingerprint, or null if no
    document with an id shares it.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("id")).where("id is not null"), "distinct-fingerprints")
    bands = F.array(*(
        F.struct(F.lit(i).alias("band"), F.col("bits").bitwiseAND(F.lit(_signed(mask)).cast("long")).alias("key"))
        for i, mask in enumerate(band_masks(radius))
    ))
    buckets = distinct.select("id", "bits", F.inline(bands))
    links = in_blocks(buckets, ["band", "key"], "bits").mapInArrow(_bucket_links(radius), "a long, b long")
    groups = distinct.join(components(links), "id", "left").select("bits", F.coalesce("root", "id").alias("component_id"))
    return prints.join(groups, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
