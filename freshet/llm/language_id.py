"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting and scoring see a text as an array of code points.  Each n-gram is
hashed into a bucket of a log-probability matrix with one column per
language; a text's score is the sum of its n-grams' rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.shared import stored
from freshet.sources.tables import read_table

UNDETERMINED = "und"
#: Longest n-gram; shorter ones count as well.
ORDER = 3
BUCKETS = 1 << 15
#: Labelled documents of one language to learn from, on average; a language with fewer gives all of them.
TRAINING_ROWS = 20_000
#: Characters turned into n-grams at a time.
SLICE_CHARS = 1 << 19
_PLAIN_LETTER = re.compile("[A-Za-z]")


def gram_buckets(points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n, the buckets of the n-grams that start at the code points."""
    mixed = np.zeros(len(points), np.uint32)
    for n in range(1, ORDER + 1):
        if len(points) < n:
            return
        mixed = (mixed[: len(points) - n + 1] ^ points[n - 1 :]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        yield n, (mixed & np.uint32(BUCKETS - 1)).astype(np.intp)


def code_points(text: str) -> np.ndarray:
    """Lower-cased text as code points, with blanks around it so that word edges count."""
    return np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; numerals such as ½ are none."""
    return text is not None and (_PLAIN_LETTER.search(text) is not None or any(map(str.isalpha, text)))


def _slices(text: str) -> Iterator[np.ndarray]:
    for at in range(0, max(1, len(text)), SLICE_CHARS):
        yield code_points(text[at : at + SLICE_CHARS])


def learn(labelled: DataFrame, rows: int = TRAINING_ROWS, smoothing: float = 0.1) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, log-probability matrix (buckets x languages) and log priors from ``doc_id``, ``text``, ``lang``.

    Learns from about ``rows`` documents of each language, chosen by a hash of
    their id, and from all of a language with fewer; priors count every
    document.  The matrix is bounded by the number of buckets and languages.
    """
    totals = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    limits = [F.when(F.col("lang") == lang, F.lit(int(rows / n * (1 << 30)))) for lang, n in totals.items() if n > rows]
    chosen = labelled.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit("language")), F.lit(1 << 30)) < F.coalesce(*limits, F.lit(1 << 30)))

    def run(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for points in _slices(text.as_py()):
                    for _, buckets in gram_buckets(points):
                        own += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(own[at])], ["lang", "bucket", "n"])

    counted = chosen.select("text", "lang").mapInArrow(run, "lang string, bucket long, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS, len(langs)))
    counts[table["bucket"], np.searchsorted(langs, table["lang"])] = table["n"]
    documents, grams = np.array([totals[lang] for lang in langs], float), counts + smoothing
    return langs, np.log(grams / grams.sum(0)).astype(np.float32), np.log(documents / max(1, documents.sum()))


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability of that language.

    A null text, a text without any letter, and every text when no language
    was learned get ``und`` and score 0.  Ties go to the language that sorts
    first.  Columns of ``docs`` with these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept.schema)}, lang_pred string, score double"

    def run(batches):
        langs, matrix, prior = shared.value
        for batch in batches:
            names, scores = [], []
            for cell in batch["text"]:
                text = cell.as_py()
                if not langs or not has_letter(text):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = prior.copy()
                for points in _slices(text):
                    for _, buckets in gram_buckets(points):
                        used = np.bincount(buckets, minlength=BUCKETS) if len(buckets) > BUCKETS else None
                        total += used @ matrix if used is not None else matrix[buckets].sum(0, dtype=np.float64)
                best = int(total.argmax())
                names.append(langs[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, schema)


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a letter: those that get a language once one is learned."""

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array([has_letter(cell.as_py()) for cell in batch["text"]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def learn_from_documents(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """A model of the labelled documents outside the held-out fifth."""
    return learn(docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & ~held_out()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, from its whole text alone."""
    docs = read_table(spark, folder, "documents")
    found = predict(docs.select("doc_id", "text"), learn_from_documents(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
