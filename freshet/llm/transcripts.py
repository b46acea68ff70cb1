"""Chat transcripts to canonical turns: a hidden Markov model finds who speaks each line.

The states are a role and whether the line opens a turn.  What is seen of a
line is its speaker marker, whether a blank line or a question came before,
its length and its ending.  Viterbi decoding recovers the states even where
markers are missing or unknown; turns are then rendered in one format.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Words before a colon that name a speaker, by role.
SPEAKERS = {
    "system": ("system", "context"),
    "user": ("user", "human", "customer", "question", "q", "instruction", "me"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "response"),
}
_ROLE_OF = {word: 1 + ROLES.index(role) for role, words in SPEAKERS.items() for word in words}
_MARKER = re.compile(r"\s*(?:#+|\*\*|\[|<)?\s*([A-Za-z]{1,12})\s*(?:\*\*|\]|>)?\s*:(?!//)\s*(?:\*\*)?\s?")
_UNKNOWN_SPEAKER = len(ROLES) + 1
#: How many values each feature of a line has: marker, what stood before, length, ending.
SIZES = (len(ROLES) + 2, 3, 4, 3)
STATES = 2 * len(ROLES)
MESSAGES = "array<struct<role:string,text:string>>"


def line_features(lines: list[str]) -> np.ndarray:
    """The features of each line that is not blank, one row per line; blank lines only show in the next one."""
    rows, before = [], 2
    for line in lines:
        if not line.strip():
            before = 1
            continue
        marker = _MARKER.match(line)
        speaker = _ROLE_OF.get(marker[1].lower(), _UNKNOWN_SPEAKER) if marker else 0
        ending = line.rstrip()[-1]
        rows.append((speaker, before, min(3, len(line) // 80), 1 if ending == "?" else 2 if ending in ".!" else 0))
        before = 0
    return np.array(rows, np.int64).reshape(-1, len(SIZES))


def learn(labelled: DataFrame, smoothing: float = 0.5) -> tuple[np.ndarray, list[np.ndarray]]:
    """Transition and feature log-probabilities from transcripts whose speakers are known.

    ``labelled`` has ``text`` and ``states``, for each line that is not blank
    twice the role's position in ``ROLES``, plus one if the line goes on with
    a turn.  Counts cover every row; rows whose states don't match their
    lines are left out.
    """

    def run(batches):
        moves = np.zeros((STATES + 1, STATES), np.int64)
        seen = [np.zeros((STATES, n), np.int64) for n in SIZES]
        for batch in batches:
            for text, states in zip(batch["text"].to_pylist(), batch["states"].to_pylist(), strict=True):
                features = line_features((text or "").split("\n"))
                if states and len(states) == len(features):
                    own = np.array(states)
                    np.add.at(moves, (np.append(STATES, own[:-1]), own), 1)
                    for table, column in zip(seen, features.T, strict=True):
                        np.add.at(table, (own, column), 1)
        for number, table in enumerate([moves, *seen]):
            state, value = np.nonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (np.full(len(state), number), state, value, table[state, value])], ["part", "state", "value", "n"])

    rows = labelled.select("text", "states").mapInArrow(run, "part long, state long, value long, n long")
    tables = [np.full((STATES + 1, STATES), smoothing), *(np.full((STATES, n), smoothing) for n in SIZES)]
    for row in rows.groupBy("part", "state", "value").agg(F.sum("n").alias("n")).collect():
        tables[row.part][row.state, row.value] += row.n
    moves, *seen = (np.log(t / t.sum(1, keepdims=True)) for t in tables)
    return moves, seen


def viterbi(features: np.ndarray, moves: np.ndarray, seen: list[np.ndarray]) -> list[int]:
    """The most likely states of a transcript's lines; ties go to the first state."""
    if not len(features):
        return []
    fits = sum(table[:, column] for table, column in zip(seen, features.T, strict=True)).T
    best, back = moves[STATES] + fits[0], []
    for fit in fits[1:]:
        paths = best[:, None] + moves[:STATES]
        back.append(paths.argmax(0))
        best = paths.max(0) + fit
    path = [int(best.argmax())]
    for choice in reversed(back):
        path.append(int(choice[path[-1]]))
    return path[::-1]


def turns(text: str, moves: np.ndarray, seen: list[np.ndarray]) -> list[dict]:
    """A transcript's turns; blank lines inside a turn stay, markers that open one go.

    A word before a colon is a marker if it is a known speaker or opens several
    turns; any other, as in "Note: ...", is the turn's own text.
    """
    lines = text.split("\n")
    states, out, gap = iter(viterbi(line_features(lines), moves, seen)), [], 0
    for line in lines:
        if not line.strip():
            gap += 1
            continue
        state = next(states)
        role, goes_on = ROLES[state // 2], state % 2
        if not out or not goes_on or out[-1]["role"] != role:
            out.append({"role": role, "text": [line]})
        else:
            out[-1]["text"] += [""] * gap + [line]
        gap = 0
    markers = [_MARKER.match(turn["text"][0]) for turn in out]
    opened = Counter(marker[1].lower() for marker in markers if marker)
    for turn, marker in zip(out, markers, strict=True):
        if marker and (marker[1].lower() in _ROLE_OF or opened[marker[1].lower()] > 1):
            turn["text"][0] = turn["text"][0][marker.end() :]
    return [{"role": turn["role"], "text": "\n".join(turn["text"]).strip()} for turn in out]


def parse(transcripts: DataFrame, model: tuple[np.ndarray, list[np.ndarray]]) -> DataFrame:
    """``transcripts`` with ``messages``, the turns found in ``text``, and ``chat``, their canonical rendering.

    A turn is rendered as its role between bars, its text and an end mark.
    A null or blank text has no messages and an empty rendering.  Columns of
    these two names are replaced.
    """
    kept = transcripts.drop("messages", "chat")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema) + f"messages {MESSAGES}"

    def run(batches):
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            found = [turns(cell.as_py() or "", *model) for cell in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "messages"])

    rendered = F.transform("messages", lambda m: F.concat(F.lit("<|"), m.role, F.lit("|>\n"), m.text, F.lit("<|end|>\n")))
    return kept.mapInArrow(run, schema).withColumn("chat", F.array_join(rendered, ""))
