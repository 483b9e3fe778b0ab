"""Spelling variants: words one edit apart, grouped under their commonest form.

Words are arranged in a trie by how often they hold each group of letters, one
group a level.  One edit adds a letter of one group, removes one of one group, or
both.  So a depth-first search for near words follows equal counts and may once
take a count one higher (surplus) and once one lower (deficit).  The few words at
the leaves it reaches are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.llm.tables import stored

RUNS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters counted together, the commonest first; all other letters are a group of their own.
LETTER_GROUPS = ("e", "n", "a", "t", "i", "o", "r", "h", "s", "u", "l", "cvw", "dyz", "mqx", "pjk", "gé", "fb")
MIN_LETTERS, MIN_COUNT, FORM_RATIO = 7, 2, 10
SHARD_WORDS = 50_000
_PAIRS, _LONG_WORD = 1 << 18, 64

# What a search has spent: nothing, a surplus, a deficit, or both.
_NONE, _SURPLUS, _DEFICIT, _BOTH = range(4)
_STEPS = {_NONE: [(0, _NONE), (1, _SURPLUS), (-1, _DEFICIT)], _SURPLUS: [(0, _SURPLUS), (-1, _BOTH)], _DEFICIT: [(0, _DEFICIT)], _BOTH: [(0, _BOTH)]}


def _one_edit_apart(longer: np.ndarray, other: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """Whether the words (code points, filled up with zeros) in each row differ by one
    letter: one ``removed`` from ``longer``, else one replaced."""
    same = longer == other
    start = np.where(same.all(axis=1), same.shape[1], np.argmin(same, axis=1))
    shifted = np.zeros_like(longer)
    shifted[:, :-1] = longer[:, 1:]
    after = np.arange(same.shape[1]) >= start[:, None]
    return np.where(removed, (~after | (shifted == other)).all(axis=1), (~same).sum(axis=1) == 1)


class WordTable:
    """Code points of words in one array, with each word's letter-group counts and both ends."""

    def __init__(self, words: pa.Array):
        self.sizes = np.asarray(pc.utf8_length(words)).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
        groups = np.full(0x110000, len(LETTER_GROUPS))
        for number, letters in enumerate(LETTER_GROUPS):
            groups[[ord(letter) for letter in letters]] = number
        row = np.repeat(np.arange(len(words)), self.sizes)
        cells = row * (len(LETTER_GROUPS) + 1) + groups[self.letters]
        self.profiles = np.bincount(cells, minlength=len(words) * (len(LETTER_GROUPS) + 1)).reshape(len(words), -1)
        self.head, self.tail = self._three(self.starts), self._three(self.starts + self.sizes - 3)

    def _three(self, begin: np.ndarray) -> np.ndarray:
        one, two, three = (self.letters[np.clip(begin + k, 0, len(self.letters) - 1)] for k in range(3))
        return one << 42 | two << 21 | three

    def _rows(self, words: np.ndarray, width: int) -> np.ndarray:
        places = np.arange(width)
        inside = places < self.sizes[words, None]
        return np.where(inside, self.letters[np.where(inside, self.starts[words, None] + places, 0)], 0)

    def near(self, longer: np.ndarray, other: np.ndarray, removed: np.ndarray) -> np.ndarray:
        """Which pairs are one letter apart.  Pairs of long words are compared one by one."""
        found, long = np.zeros(len(longer), bool), self.sizes[longer] > _LONG_WORD
        blocks = [np.flatnonzero(~long), *np.flatnonzero(long)[:, None]]
        for block in blocks:
            width = int(self.sizes[longer[block]].max(initial=0)) + 1
            found[block] = _one_edit_apart(self._rows(longer[block], width), self._rows(other[block], width), removed[block])
        return found


class CountTrie:
    """Words by their letter-group counts (``profiles``, a row each)."""

    def __init__(self, profiles: np.ndarray):
        self.order = np.lexsort(profiles.T[::-1])
        rows = profiles[self.order].astype(np.int64)
        self.levels, node = [], np.zeros(len(rows), np.int64)
        self.base = int(rows.max(initial=0)) + 2
        for counts in rows.T:
            keys = node * self.base + counts
            first = np.concatenate([[True], keys[1:] != keys[:-1]])
            self.levels.append(keys[first])
            node = np.cumsum(first) - 1
        self.begins = np.append(np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]])), len(rows))

    def search(self, profiles: np.ndarray, spent: np.ndarray, block: int = _PAIRS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Depth-first search for all queries at once: (query, word, spent) of the words
        that may be near.  A pair of words is found from one of its two sides: the longer
        word, or the one that has less of the first letter group in which they differ."""
        stack = [(0, np.arange(len(profiles)), np.zeros(len(profiles), np.int64), spent)]
        while stack:
            level, query, node, state = stack.pop()
            if len(query) > block:
                half = len(query) // 2
                stack += [(level, query[part], node[part], state[part]) for part in (slice(half), slice(half, None))]
            elif level < len(self.levels):
                keys, found = self.levels[level], []
                for before, steps in _STEPS.items():
                    held = np.flatnonzero(state == before)
                    for change, after in steps if len(held) else ():
                        counts = profiles[query[held], level] + change
                        wanted = node[held] * self.base + counts
                        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                        hit = (keys[place] == wanted) & (counts >= 0) & (counts < self.base)
                        found.append((query[held[hit]], place[hit], np.full(hit.sum(), after)))
                stack.append((level + 1, *map(np.concatenate, zip(*found)))) if found else None
            else:
                keep = state != _SURPLUS
                query, node, state = query[keep], node[keep], state[keep]
                sizes = self.begins[node + 1] - self.begins[node]
                within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                yield np.repeat(query, sizes), self.order[np.repeat(self.begins[node], sizes) + within], np.repeat(state, sizes)


def _near_in_shard(shard: pa.Table) -> pa.Table:
    """Near words among the rows of one part of the trie: its own words (``spent`` 0), and
    words of other parts that may have near ones here."""
    shard = shard.sort_by("spent").combine_chunks()
    words, spent = shard["word"].combine_chunks(), np.asarray(shard["spent"]).astype(np.int64)
    table, own = WordTable(words), int((spent == _NONE).sum())
    part = shard["part"][0].as_py()
    table.profiles[:, : len(part)] = part  # what a word had to change to get here is in ``spent``
    found = [np.empty((2, 0), np.int64)]
    if own:
        for query, word, state in CountTrie(table.profiles[:own]).search(table.profiles, spent):
            # Of seven letters or more, one edit leaves the first three or the last three as they were.
            keep = (table.head[query] == table.head[word]) | (table.tail[query] == table.tail[word]) | (table.sizes[word] < 7)
            keep &= (state != _NONE) | (query < word)
            query, word, removed = query[keep], word[keep], state[keep] == _DEFICIT
            near = table.near(query, word, removed)
            found.append(np.stack([query[near], word[near]]))
    one, other = np.concatenate(found, axis=1)
    this, that = np.concatenate([one, other]), np.concatenate([other, one])
    return pa.table({"word": words.take(pa.array(this)), "near": words.take(pa.array(that)), "near_n": shard["n"].take(pa.array(that))})


def _count_of(letters: str) -> Column:
    return F.length("word") - F.length(F.translate("word", letters, ""))


def _routes(depth: int) -> list[tuple[tuple[int, ...], int]]:
    """Changes of the first ``depth`` counts that a search may follow, and what they spend."""
    routes = [((), _NONE)]
    for _ in range(depth):
        routes = [((*changes, change), after) for changes, spent in routes for change, after in _STEPS[spent]]
    return routes


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``word``, ``near``, ``near_n``: all pairs of ``words`` (``word``, unique, and ``n``) one
    letter apart, in both directions.

    The upper levels of the trie divide the words into parts, each searched by one
    task.  They are as many as it takes for no part to hold over ``shard_words`` words.
    """
    for depth in range(2, len(LETTER_GROUPS) + 1):
        counts = [_count_of(letters) for letters in LETTER_GROUPS[:depth]]
        largest = words.groupBy(*[c.alias(f"c{k}") for k, c in enumerate(counts)]).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= shard_words:
            break
    held = words.select("word", "n", F.array(*counts).alias("counts"))
    routes = F.array(*[
        F.struct(F.array(*[F.lit(change) for change in changes]).alias("changes"), F.lit(spent).alias("spent"))
        for changes, spent in _routes(depth)
    ])
    routed = held.select("word", "n", "counts", F.inline(routes)).select(
        "word", "n", "spent", F.zip_with("counts", "changes", lambda count, change: count + change).alias("part"))
    routed = routed.where(F.array_min("part") >= 0)
    return routed.groupBy("part").applyInArrow(_near_in_shard, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """For every word of ``words`` (``word``, unique, and ``n``, its count): ``n_near`` words one
    letter apart, its ``form`` with ``form_n``, and the ``root`` that forms lead to.

    The form is the commonest near word, the first in code-point order among equals,
    if it is at least ``ratio`` times as common; else null.  An empty table gives an
    empty result.
    """
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n"),
    ), "forms")
    # Counts grow by the ratio from form to form, which bounds the steps.
    largest, steps = found.agg(F.max("form_n")).first()[0] or 0, 0
    while ratio ** (steps + 1) <= largest:
        steps += 1
    links = found.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = links.select(F.col("root").alias("word"), F.col("next").alias("root"))
    for _ in range(steps - 1):
        roots = roots.join(links, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for every run of ``min_letters`` letters or more in the whole texts of
    ``docs``, with A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUNS), F.lit(0))).alias("run"))
    return runs.where(F.length("run") >= min_letters).select("doc_id", F.translate("run", UPPER, LOWER).alias("word"))


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """:func:`spelling_forms` of the words that occur ``min_count`` times or more in ``words``, a row
    for each occurrence.  Shorter words are left out, as many of them are near by chance."""
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    return spelling_forms(stored(counts.where(F.col("n") >= min_count), "words"))
