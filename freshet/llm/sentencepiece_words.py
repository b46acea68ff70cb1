"""SentencePiece encoding and decoding with a Viterbi pass shared by common prefixes.

A text's distinct words, each with its marked leading blanks, are sorted into
a trie and walked depth-first.  The forward state of a prefix is its last
piece, so words with a common prefix reuse the states of that prefix.  In a
merge-based vocabulary two pieces may follow each other exactly if merging
their joined characters gives the two pieces back; under that rule one path
survives per prefix, and it is the library's own encoding.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.sources.tables import read_table

MARK = "▁"
MODEL = "piece_bpe_32k.model"
#: Characters whose distinct words are encoded together.
SLICE_CHARS = 1 << 21
#: Words whose ids a worker keeps for its next texts, as new and as many again from before.
KNOWN_WORDS = 150_000
#: Rows that are decoded at once.
DECODED_ROWS = 1_000
#: Pairs of pieces whose merging a worker remembers.
KNOWN_PAIRS = 500_000
#: No piece joins a newline, or a blank that follows a word, with what stands before it.
_WORD = re.compile(f"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n")


class Pieces:
    """A vocabulary: ids and scores of its pieces, and the pairs of pieces that stay apart."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.text = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(self.text)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {self.text[i]: i for i in plain}
        self.score = {self.text[i]: model.get_score(i) for i in plain}
        byte_ids = [i for i in range(len(self.text)) if model.is_byte(i)]
        self.byte_ids = {int(self.text[i][3:5], 16): i for i in byte_ids}
        self.raw = [t.replace(MARK, " ").encode() for t in self.text]
        for value, i in self.byte_ids.items():
            self.raw[i] = bytes((value,))
        self.apart: dict[int, bool] = {}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """``text`` after merging, again and again, the leftmost adjacent pair with the best score."""
        parts = list(text)
        while True:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            if not scores or (best := max(scores)) == -np.inf:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word as 32-bit integers, found in one depth-first walk over their trie.

        ``begin`` and ``last`` hold where the last piece of each prefix of the
        current word starts, and its id.  A character outside the vocabulary is
        a piece of its own.
        """
        found, before, begin, last = {}, "", [0], [0]
        get, apart, size = self.ids.get, self.apart, len(self.text)
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del begin[shared + 1 :], last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                at = get(word[start])
                if at is None:
                    at = size + ord(word[start])
                while start:  # exactly one piece fits, most often a short one
                    key = last[start] << 21 | at
                    fits = apart.get(key)
                    if fits is None:
                        ahead, piece = word[begin[start] : start], word[start:end]
                        fits = apart[key] = self.merged(ahead + piece) == [ahead, piece]
                    if fits:
                        break
                    start -= 1
                    while (at := get(word[start:end])) is None:
                        start -= 1
                begin.append(start)
                last.append(at)
            path, end = [], len(word)
            while end:
                start, at = begin[end], last[end]
                path += (at,) if at < size else [self.byte_ids[b] for b in reversed(word[start:end].encode())]
                end = start
            path.reverse()
            found[word] = array("i", path).tobytes()
            before = word
        return found

    def known_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of ``words`` at least; a word that keeps coming is worked out once."""
        if len(self.recent) > KNOWN_WORDS:
            self.older, self.recent = self.recent, {}
        if len(self.apart) > KNOWN_PAIRS:
            self.apart = {}
        missing = words - self.recent.keys()
        again = missing & self.older.keys()
        self.recent.update((word, self.older[word]) for word in again)
        self.recent |= self.encode_words(missing - again)
        return self.recent

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; byte pieces become the characters they spell."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def marked_words(text: str) -> list[str]:
    return _WORD.findall(MARK + text.replace(" ", MARK)) if text else []


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``ids``, the SentencePiece encoding of ``text`` by the merge-based vocabulary at ``model``.

    An empty text has no ids and a null text has null.  An existing column
    ``ids`` is replaced.  ``model`` is a path that every executor can open.
    """
    kept = docs.drop("ids")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def run(batches):
        pieces = load_pieces(model)
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                texts, size = [], 0
                while at + len(texts) < batch.num_rows and size < SLICE_CHARS:
                    texts.append(batch["text"][at + len(texts)].as_py())
                    size += len(texts[-1] or "")
                words = [marked_words(t or "") for t in texts]
                known = pieces.known_words(set().union(*words))
                encoded = [b"".join(map(known.__getitem__, own)) for own in words]
                ends = np.cumsum([0, *map(len, encoded)], dtype=np.int64) // 4
                flat = pa.array(np.frombuffer(b"".join(encoded), np.int32))
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), flat, mask=pa.array([t is None for t in texts]))
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(texts)).columns, ids], [*batch.schema.names, "ids"])
                at += len(texts)

    return kept.mapInArrow(run, f"{schema}, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` spell; null ids give null."""
    kept = encoded.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def run(batches):
        pieces = load_pieces(model)
        for batch in batches:
            for at in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                texts = (pieces.decode(cell.values.to_numpy().tolist()) if cell.is_valid else None for cell in part["ids"])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return kept.mapInArrow(run, f"{schema}, decoded string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives its text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    both = decode(encode(read_table(spark, folder, "documents").select("doc_id", "text"), model), model)
    return both.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))
