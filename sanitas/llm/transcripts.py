"""Chat formatting: speaker turns recovered from plain transcripts.

Each line of a transcript shows features: the kind of speaker marker it begins
with, whether a gap precedes it, and its shape.  A hidden Markov model over the
roles, counted from lines of known role, explains the lines; the Viterbi path
gives each line its role, also where markers are missing or unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# Speaker names in common use, by the role they announce.
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "prompt"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "response"),
}
_KINDS = ("none", *ROLES, "name")
_MARKED = re.compile(r" {0,2}[#*<\[|]* ?([^\W\d_][\w ]{0,20}?)\s*[\]>|*]*\s*:[*]*[ \t]?(.*)", re.DOTALL)
_ROLE_OF = {name: role for role, names in MARKERS.items() for name in names}


class Line(NamedTuple):
    """A non-blank line: as it stands, without its marker, and the blank lines before it."""

    text: str
    said: str
    marker: int
    gap: bool
    shape: int
    blank: tuple[str, ...]


def read_lines(transcript: str | None) -> list[Line]:
    """Non-blank lines.  ``shape`` tells questions and long lines apart."""
    lines, blank = [], []
    for raw in re.split(r"\r?\n", transcript or ""):
        if not raw.strip():
            blank.append(raw)
            continue
        marked = _MARKED.fullmatch(raw)
        role = _ROLE_OF.get(marked[1].lower()) if marked else None
        known = _KINDS.index(role) if role else _KINDS.index("name") if marked and len(marked[1].split()) < 3 else 0
        said = marked[2] if role else raw
        shape = 2 * (len(said) > 200) + said.rstrip().endswith("?")
        lines.append(Line(raw, said, known, bool(blank) or not lines, shape, tuple(blank)))
        blank = []
    return lines


class RoleModel(NamedTuple):
    """Log probabilities: first role; next role [gap or marker before][from][to]; marker and shape [role]."""

    first: np.ndarray
    follow: np.ndarray
    marker: np.ndarray
    shape: np.ndarray


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Events of the model with their numbers, from transcripts whose lines have a role each."""
    for batch in batches:
        totals: dict[tuple[str, int, int, int], int] = {}
        for text, roles in zip(batch.column("text").to_pylist(), batch.column("line_roles").to_pylist()):
            before = None
            for line, role in zip(read_lines(text), roles or []):
                if role not in ROLES:
                    before = None
                    continue
                at = ROLES.index(role)
                events = [("marker", 0, at, line.marker), ("shape", 0, at, line.shape)]
                events.append(("first", 0, 0, at) if before is None else ("follow", int(line.gap or line.marker > 0), before, at))
                for event in events:
                    totals[event] = totals.get(event, 0) + 1
                before = at
        rows = [(*event, count) for event, count in totals.items()]
        columns = zip(*rows) if rows else [[]] * 5
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "a", "b", "c", "n"])


def fit_roles(examples: DataFrame) -> RoleModel:
    """Counts the model from ``examples``: ``text`` and ``line_roles``, a role for each non-blank line."""
    counted = examples.select("text", "line_roles").mapInArrow(_counts, "part string, a int, b int, c int, n long")
    size = len(ROLES)
    tables = {
        "first": np.full((1, 1, size), 0.5), "follow": np.full((2, size, size), 0.01) + np.eye(size) * 0.5,
        "marker": np.full((1, size, len(_KINDS)), 0.05), "shape": np.full((1, size, 4), 0.5),
    }
    for role in ROLES:
        tables["marker"][0, ROLES.index(role), [0, _KINDS.index(role)]] += 1
    for part, a, b, c, n in counted.groupBy("part", "a", "b", "c").agg(F.sum("n")).collect():
        tables[part][a, b, c] += n
    logs = {name: np.log(table / table.sum(axis=-1, keepdims=True)) for name, table in tables.items()}
    return RoleModel(logs["first"][0, 0], logs["follow"], logs["marker"][0], logs["shape"][0])


def viterbi(lines: list[Line], model: RoleModel) -> list[str]:
    """The most likely role of each line."""
    if not lines:
        return []
    emitted = [model.marker[:, line.marker] + model.shape[:, line.shape] for line in lines]
    score, back = model.first + emitted[0], []
    for line, likelihood in zip(lines[1:], emitted[1:]):
        paths = score[:, None] + model.follow[int(line.gap or line.marker > 0)]
        back.append(paths.argmax(axis=0))
        score = paths.max(axis=0) + likelihood
    path = [int(score.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return [ROLES[state] for state in reversed(path)]


def turns(lines: list[Line], roles: list[str]) -> list[tuple[str, str]]:
    """(role, text) of each turn; a marker of the role opens a new turn even if the role
    stays.  Within a turn the text keeps its indentation and blank lines, and what
    looks like the marker of another role is text."""
    found: list[tuple[str, list[str]]] = []
    for line, role in zip(lines, roles):
        announced = line.marker == _KINDS.index(role)
        if announced or not found or found[-1][0] != role:
            found.append((role, [line.said if announced else line.text]))
        else:
            found[-1][1].extend([*line.blank, line.text])
    return [(role, "\n".join(texts)) for role, texts in found]


def render(dialogue: list[tuple[str, str]]) -> str:
    """Turns in one canonical form.  A backslash goes into every ``<|`` that a text holds,
    so no text can pass for the mark of a turn; taking one out gives the text back."""
    escaped = [(role, re.sub(r"<(\\*)\|", r"<\1\\|", text)) for role, text in dialogue]
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in escaped)


FORMATTED = "conv_id long, roles array<string>, texts array<string>, line_roles array<string>, formatted string"


def format_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """For every row of ``transcripts`` (``conv_id``, ``text``): the ``roles`` and ``texts`` of
    its turns, the role of each non-blank line and the ``formatted`` dialogue.

    Null, empty and blank transcripts have no turns and an empty dialogue.  Other
    columns are ignored.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for text in batch.column("text").to_pylist():
                lines = read_lines(text)
                roles = viterbi(lines, model)
                dialogue = turns(lines, roles)
                for column, value in zip(columns, ([r for r, _ in dialogue], [t for _, t in dialogue], roles, render(dialogue))):
                    column.append(value)
            strings = pa.list_(pa.string())
            arrays = [pa.array(column, kind) for column, kind in zip(columns, (strings, strings, strings, pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").cast(pa.int64()), *arrays], ["conv_id", "roles", "texts", "line_roles", "formatted"]
            )

    return transcripts.select("conv_id", "text").mapInArrow(formatted, FORMATTED)
