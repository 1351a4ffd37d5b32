"""Phrases that occur more often than their parts suggest, from weighted automata.

Each task turns its documents' sorted word runs into an acyclic automaton: a path leads
from the language over the words of a run, and the state at its end holds the number of
occurrences. The automata are cut at the same places in the order of paths, and the
parts between two cuts meet in one task, which adds up their weights. The paths with
enough weight make a table of counts, in which the parts of each phrase are looked up.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quintet.llm.stored import stored

#: Stands between pieces of text; UTF-8 never holds this byte.
BREAK = b"\xff"
#: Lower-cases A-Z and marks the characters that end a piece; a tab parts words like a blank.
PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else 255 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256)
)
#: Bytes of text counted together, and states added up at once, in one task.
TEXT_BYTES = 8 << 20
STATES = 1_500_000
#: About how many passages the cuts are chosen from, and their characters.
PASSAGES = 4_000
PASSAGE_CHARS = 200


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text, with ``BREAK`` after each piece."""
    return ((text or b"").translate(PLAIN).replace(BREAK, b" \xff ") + b" \xff").split()


class Automaton(NamedTuple):
    """An acyclic automaton whose states are numbered level by level in the order of their
    paths. ``words`` are the sorted labels; a state is its parent's number times their
    count plus its label's number. Level 0 has the languages."""

    words: list[bytes]
    states: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def of_texts(cls, texts: Iterable[tuple[bytes, list[bytes]]], longest: int) -> Automaton:
        """All runs of up to ``longest`` words in ``texts`` (language, words)."""
        number: dict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        found, langs = [], []
        for lang, words in texts:
            found.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
            langs.append(number[lang])
        listed = list(number)
        order = sorted(range(len(listed)), key=listed.__getitem__)
        rank = np.empty(len(listed) + 1, np.int64)
        rank[order] = np.arange(len(listed))
        rank[-1] = -1
        if BREAK in number:
            rank[number[BREAK]] = -1
        text = rank[np.concatenate([*found, np.full(longest, -1, np.int32)])]
        lang = rank[np.repeat(langs, [len(x) for x in found])] if found else text[:0]
        at = np.flatnonzero(text >= 0)
        label, parent = lang[at], np.zeros(len(at), np.int64)
        states, weights = [], []
        for level in range(longest + 1):
            codes, parent, n = np.unique(parent * len(listed) + label, return_inverse=True, return_counts=True)
            states.append(codes)
            weights.append(n)
            label = text[at + level]
            goes_on = label >= 0
            at, parent, label = at[goes_on], parent[goes_on], label[goes_on]
        return cls([listed[i] for i in order], states, weights)

    @classmethod
    def union(cls, parts: list[Automaton]) -> Automaton:
        """One automaton for the paths of all, with added weights."""
        words = sorted(set().union(*(p.words for p in parts)))
        number = {w: i for i, w in enumerate(words)}
        labels = [np.fromiter(map(number.__getitem__, p.words), np.int64, len(p.words)) for p in parts]
        parents = [np.zeros(1, np.int64) for _ in parts]
        states, weights = [], []
        for level in range(len(parts[0].states)):
            codes = []
            for p, label, parent in zip(parts, labels, parents):
                above, own = np.divmod(p.states[level], len(p.words))
                codes.append(parent[above] * len(words) + label[own])
            merged, place = np.unique(np.concatenate(codes), return_inverse=True)
            weight = np.zeros(len(merged), np.int64)
            np.add.at(weight, place, np.concatenate([p.weights[level] for p in parts]))
            states.append(merged)
            weights.append(weight)
            parents = np.split(place, np.cumsum([len(c) for c in codes])[:-1])
        return cls(words, states, weights)

    def before(self, path: tuple[bytes, ...]) -> list[int]:
        """How many states of each level come before ``path`` in the order of paths."""
        count, at, on_path = [], 0, True
        for level, codes in enumerate(self.states):
            code = at * len(self.words)
            if on_path and level < len(path):
                label = bisect_left(self.words, path[level])
                code += label
                on_path = label < len(self.words) and self.words[label] == path[level]
            else:
                on_path = False
            at = int(np.searchsorted(codes, code))
            on_path = on_path and at < len(codes) and int(codes[at]) == code
            # A beginning of the path comes before it, and what follows that may, too.
            count.append(at + (on_path and level < len(path) - 1))
            on_path = on_path and level < len(path) - 1
        return count

    def between(self, low: list[int], high: list[int]) -> Automaton:
        """The states from ``low`` to ``high`` (numbers by level), and without weight those
        that lead to them."""
        size, states, weights, upper = len(self.words), [], [], None
        for level in range(len(self.states) - 1, -1, -1):
            a, b = low[level], high[level]
            first = a if upper is None or not len(upper) else min(a, int(upper[0]) // size)
            codes = self.states[level][first:b]
            weight = self.weights[level][first:b].copy()
            weight[: a - first] = 0
            if upper is not None:
                states[-1] = upper - first * size
            states.append(codes)
            weights.append(weight)
            upper = codes
        states, weights = states[::-1], weights[::-1]
        used = np.unique(np.concatenate([s % size for s in states]))
        states = [s // size * len(used) + np.searchsorted(used, s % size) for s in states]
        return Automaton([self.words[i] for i in used], states, weights)

    def packed(self) -> bytes:
        """Compressed, with steps between parents in place of their numbers."""

        def small(a: np.ndarray) -> np.ndarray:
            return a.astype(np.min_scalar_type(int(a.max(initial=0))))

        split = [np.divmod(s, max(len(self.words), 1)) for s in self.states]
        arrays = [(small(np.diff(above, prepend=0)), small(own), small(w)) for (above, own), w in zip(split, self.weights)]
        return zstandard.compress(pickle.dumps((self.words, arrays)), 1)

    @classmethod
    def unpacked(cls, data: bytes) -> Automaton:
        words, arrays = pickle.loads(zstandard.decompress(data))
        states = [np.cumsum(step, dtype=np.int64) * len(words) + own for step, own, _ in arrays]
        return cls(words, states, [w.astype(np.int64) for *_, w in arrays])

    def paths(self, least: int) -> pd.DataFrame:
        """lang, size, phrase and n of each state with a weight of ``least`` or more, and of
        each language."""
        frames = []
        for level, weight in enumerate(self.weights):
            chosen = np.flatnonzero(weight >= (least if level else 1))
            at, labels = chosen, []
            for above in range(level, -1, -1):
                at, own = np.divmod(self.states[above][at], len(self.words))
                labels.append(own.tolist())
            rows = [[self.words[i].decode("utf-8", "replace") for i in path[::-1]] for path in zip(*labels)]
            frames.append(
                pd.DataFrame(
                    {"lang": [r[0] for r in rows], "size": level, "phrase": [" ".join(r[1:]) for r in rows], "n": weight[chosen]}
                )
            )
        return pd.concat(frames)


def _cuts(rows: DataFrame, parts: int) -> list[tuple[bytes, ...]]:
    """Paths that part the runs of a sample of passages evenly. They only spread the work;
    counts are the same for any."""
    size = F.length("text")
    start = F.pmod(F.xxhash64("text"), F.greatest(size - PASSAGE_CHARS, F.lit(0)) + 1).cast("int") + 1
    passages = rows.where("text is not null").select("lang", F.substring("text", start, F.lit(PASSAGE_CHARS)).alias("passage"))
    some = set()
    for r in passages.sample(min(1.0, PASSAGES / max(rows.count(), 1)), seed=1).collect():
        words = words_of(r.passage.encode())
        some.update((r.lang.encode(), a, b) for a, b in zip(words, words[1:]) if BREAK not in (a, b))
    found = sorted(some)
    return sorted({found[len(found) * i // parts] for i in range(1, parts)}) if found else []


def phrase_counts(
    docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """(lang, size, phrase, n): every run of ``size`` up to ``longest`` words within a
    piece that occurs ``least`` times or more in its language. Size 0 has the number of
    all words of a language."""
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    cuts = _cuts(rows, max(1, rows.rdd.getNumPartitions()))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[bytes, bytes | None]] = []
        size = 0

        def parted() -> pd.DataFrame:
            whole = Automaton.of_texts(((lang, words_of(text)) for lang, text in held), longest)
            places = [[0] * (longest + 1), *map(whole.before, cuts), [len(s) for s in whole.states]]
            some = [(i, a, b) for i, (a, b) in enumerate(zip(places, places[1:])) if a != b]
            return pd.DataFrame({"part": [i for i, *_ in some], "data": [whole.between(a, b).packed() for _, a, b in some]})

        for frame in frames:
            for lang, text in frame.itertuples(index=False, name=None):
                held.append((lang.encode(), text))
                size += len(text or b"")
                if size >= TEXT_BYTES:
                    yield parted()
                    held, size = [], 0
        if held:
            yield parted()

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[Automaton] = []
        waiting, joined = 0, 0
        for frame in frames:
            for data in frame["data"]:
                held.append(Automaton.unpacked(data))
                waiting += sum(map(len, held[-1].states))
                if waiting >= max(STATES, joined):  # as many as are joined already, so that each is seldom joined anew
                    held = [Automaton.union(held)]
                    waiting, joined = 0, sum(map(len, held[0].states))
        if held:
            yield Automaton.union(held).paths(least)

    parts = rows.select("lang", F.col("text").cast("binary").alias("text")).mapInPandas(count, "part int, data binary")
    return parts.repartitionById(len(cuts) + 1, F.col("part")).mapInPandas(add, "lang string, size int, phrase string, n long")


def _run(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def score(a: Column, l: Column, r: Column) -> Column:
    """A million times a * a / (l * r), rounded down; exact for counts of up to 15 digits."""
    a, l, r = (c.cast("decimal(15,0)") for c in (a, l, r))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, within: int = 50, top: int = 2000,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words: lang, rank, phrase, a, l,
    r, n and score.

    a, l and r count the phrase and the two parts of its weakest cut; n counts all words.
    The score is a million times a * a / (l * r), rounded down. A phrase needs ``least``
    occurrences and is left out if a longer phrase around it has ``within`` percent of
    them. Null texts are empty, a null language is ``und``, and repeated rows count as
    often as they occur. Without phrases there are no rows.
    """
    counts = stored(phrase_counts(docs, longest, least, text_col, lang_col), "phrase_counts")
    words = F.split("phrase", " ")
    phrases = counts.where("size >= 2").select("lang", "phrase", "size", words.alias("words"), F.col("n").alias("a"))
    inner = (
        phrases.where("size >= 3")
        .select("lang", "words", "size", "a", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
        .select("lang", "words", "a", "k", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("at"))
        .groupBy("lang", _run(F.col("words"), F.col("at"), F.col("k")).alias("phrase"))
        .agg(F.max("a").alias("around"))
    )
    left = phrases.join(inner, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < within * F.col("a"))
    )
    cut = left.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        _run(F.col("words"), F.lit(1), F.col("k")).alias("first"),
        _run(F.col("words"), F.col("k") + 1, F.col("size")).alias("rest"),
    )
    known = counts.where("size >= 1")
    scored = cut.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]
    )
    weakest = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r").withColumn("rank", F.row_number().over(order))
    total = counts.where("size = 0").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
