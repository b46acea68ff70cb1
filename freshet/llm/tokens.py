"""Token counts of a text's sections from one encoding of the whole text.

A document is encoded once.  The byte lengths of its tokens give their spans,
which are joined to the spans of its sections.  A token that crosses a
boundary belongs to the section that holds most of its bytes, the earlier
one on a tie, so the sections' counts add up to the document's.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.sources.tables import read_table

#: The vocabulary of byte_bpe_50k.json as ranks; token ids are the same.
RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = {"<|endoftext|>": 50256}
#: How this vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level encoding in a tokenizer folder; its end-of-text string stands for one id."""
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


@lru_cache(maxsize=2)
def token_lengths(folder: str) -> np.ndarray:
    """Bytes of each token id."""
    encoding = load_encoding(folder)
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)], np.int64)


def attribute(lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many tokens each section gets, from the tokens' lengths and the sections' end offsets."""
    stop = np.cumsum(lengths)
    first = np.searchsorted(ends, stop - lengths, "right")
    last = np.searchsorted(ends, stop - 1, "right")
    for i in np.flatnonzero(first != last):
        edges = np.concatenate([[stop[i] - lengths[i]], ends[first[i] : last[i]], [stop[i]]])
        first[i] += int(np.argmax(np.diff(edges)))
    return np.bincount(first, minlength=len(ends))


def line_tokens(docs: DataFrame, tokenizers: str) -> DataFrame:
    """Tokens of each line of each text: ``doc_id``, ``line`` from 0, ``start`` and ``n_bytes`` of its span, ``n_tokens``.

    A line holds its newline, and a text that ends with one has no empty last
    line.  A null or empty text is one line without tokens.  The end-of-text
    string inside a text is one token, as it is when texts are packed.  Rows that repeat a doc_id are counted each.  ``tokenizers`` is the folder of vocabularies.
    """

    def run(batches):
        encoding, lengths = load_encoding(tokenizers), token_lengths(tokenizers)
        for batch in batches:
            sizes, starts, spans, counts = [], [], [], []
            for cell in batch["text"]:
                text = cell.as_py() or ""
                raw = np.frombuffer(text.encode(), np.uint8)
                ends = np.flatnonzero(raw == 10) + 1
                if not len(ends) or ends[-1] != len(raw):
                    ends = np.append(ends, len(raw))
                sizes.append(len(ends))
                starts.append(np.concatenate([[0], ends[:-1]]))
                spans.append(np.diff(ends, prepend=0))
                counts.append(attribute(lengths[encoding.encode_to_numpy(text, allowed_special="all")], ends))
            line = np.concatenate([np.arange(n) for n in sizes]) if sizes else np.zeros(0, np.int64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            columns = [np.concatenate(c).astype(np.int64) if c else np.zeros(0, np.int64) for c in (starts, spans, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(owner)), pa.array(line, pa.int64()), *map(pa.array, columns)],
                ["doc_id", "line", "start", "n_bytes", "n_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, line long, start long, n_bytes long, n_tokens long")


def document_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every line of the ``documents`` table."""
    return line_tokens(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
