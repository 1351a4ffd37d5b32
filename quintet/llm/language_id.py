"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds a sample of labelled text. A text is parsed
into the longest phrases that occur in that sample, one after the other; each phrase
costs as many bits as it takes to point into the sample. The language that needs the
fewest bits for the text wins.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Passages sampled for a language, and their characters.
PASSAGES = 250
PASSAGE_CHARS = 300
#: Texts are parsed side by side in stretches of this many bytes, so that a long one takes no longer.
STRETCH = 512
#: Bytes parsed together.
BLOCK_BYTES = 4 << 20
#: Parts words: every ASCII character that is no letter.
LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def plain(text: str) -> bytes:
    """Lower-cased words in UTF-8 with a blank around each."""
    return b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split()) + b" "


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The transitions of each state over bytes; state 0 is the start, and every
    substring of ``text`` is a path from it."""
    after: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new, at = len(after), last
        after.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and c not in after[at]:
            after[at][c] = new
            at = link[at]
        if at >= 0:
            to = after[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(after)
                after.append(after[to].copy())
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and after[at].get(c) == to:
                    after[at][c] = copy
                    at = link[at]
        last = new
    return after


class CrossParser:
    """Counts each text's phrases by every language's sample."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        self.bits = np.array([math.log2(len(samples[x]) + 1) for x in self.languages])
        seen = sorted(set(b"".join(samples.values())))
        self.width = len(seen) + 1  # column 0 is for bytes that no sample has
        self.column = np.zeros(256, np.intp)
        self.column[seen] = np.arange(1, self.width)
        self.tables = [self._table(suffix_automaton(samples[x])) for x in self.languages]

    def _table(self, after: list[dict[int, int]]) -> np.ndarray:
        """Where each state's row has, for each byte, the place of the next state's row;
        0 is a row without any transition, and the start follows it."""
        table = np.zeros((len(after) + 1) * self.width, np.int32)
        sizes = [len(x) for x in after]
        rows = np.repeat(np.arange(1, len(after) + 1), sizes)
        table[rows * self.width + self.column[[c for x in after for c in x]]] = (
            np.array([to for x in after for to in x.values()], np.int64) + 1
        ) * self.width
        return table

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases of each text (rows) by language (columns)."""
        sizes = np.array([len(x) for x in texts])
        column = self.column[np.frombuffer(b"".join(texts), np.uint8)]
        stretches = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), stretches)
        within = (np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)) * STRETCH
        start = (np.cumsum(sizes) - sizes)[owner] + within
        length = np.minimum(sizes[owner] - within, STRETCH)
        longest_first = np.argsort(-length, kind="stable")
        start, length, owner = start[longest_first], length[longest_first], owner[longest_first]
        active = np.searchsorted(-length, -np.arange(STRETCH), side="left")
        count = np.zeros((len(self.tables), len(owner)), np.int32)
        state = np.zeros((len(self.tables), len(owner)), np.int32)
        for step, n in enumerate(active[active > 0].tolist()):
            found = column[start[:n] + step]
            for table, at, phrases in zip(self.tables, state[:, :n], count[:, :n]):
                to = table[at + found]
                ended = to == 0
                phrases += ended
                at[:] = np.where(ended, table[self.width + found], to)  # the next phrase begins here
        return np.array([np.bincount(owner, weights=c, minlength=len(texts)) for c in count]).T

    def predict(self, texts: pd.Series) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of the likelihood."""
        names, scores = ["und"] * len(texts), np.zeros(len(texts))
        known = [i for i, x in enumerate(texts) if x and any(map(str.isalpha, x))] if self.languages else []
        at = 0
        while at < len(known):
            block, size = [], 0
            while at + len(block) < len(known) and size < BLOCK_BYTES:
                block.append(plain(texts.iloc[known[at + len(block)]]))
                size += len(block[-1])
            cost = self.phrases(block) * self.bits
            best = cost.argmin(axis=1)
            share = 1 / np.exp2(cost.min(axis=1, keepdims=True) - cost).sum(axis=1)
            for i, b, s in zip(known[at : at + len(block)], best.tolist(), share.tolist()):
                names[i], scores[i] = self.languages[b], s
            at += len(block)
        return names, scores


_OPEN: dict[int, CrossParser] = {}


def held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document is left out of the samples, by its id; a null id isn't."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % folds == fold


def language_samples(docs: DataFrame) -> dict[str, bytes]:
    """Plain text of each language: one passage from somewhere in each of ``PASSAGES``
    documents, picked by a hash. ``docs`` has text and lang without nulls."""
    # Bounded shares of each language's rows, so that no task has to order all of them.
    n = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not n:
        return {}
    share = F.create_map(*[F.lit(x) for lang, rows in n.items() for x in (lang, min(1.0, 4 * PASSAGES / rows))])
    even = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(1 << 53)
    size = F.length("text")
    start = F.pmod(F.xxhash64("text"), F.greatest(size - PASSAGE_CHARS, F.lit(0)) + 1).cast("int") + 1
    passages = docs.select("lang", even.alias("pick"), F.substring("text", start, F.lit(PASSAGE_CHARS)).alias("passage")).where(
        F.col("pick") < share[F.col("lang")]
    )
    first = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "passage"))
    found: dict[str, list[bytes]] = {}
    for r in passages.withColumn("n", first).where(F.col("n") <= PASSAGES).orderBy("lang", "n").collect():
        found.setdefault(r.lang, []).append(plain(r.passage))
    return {lang: b"".join(parts) for lang, parts in found.items()}


def identify_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Per document: doc_id, held_out (its id keeps it out of the samples), lang_pred and
    score, the predicted language's share of the likelihood, from 0 to 1.

    Samples come from labelled documents that aren't held out. A null text and one without
    a letter get ``und`` and 0, like all texts if there is no sample; ties go to the first
    language by name. Repeated rows are judged alike, and an empty table gives no rows.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
        held_out(F.col(id_col)).alias("held_out"),
    )
    samples = language_samples(rows.where("not held_out and lang is not null and text is not null"))
    shared = docs.sparkSession.sparkContext.broadcast(samples)
    key = hash(tuple(sorted(samples.items())))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if key not in _OPEN:
            _OPEN.clear()
            _OPEN[key] = CrossParser(shared.value)
        names, scores = _OPEN[key].predict(texts)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return rows.select("doc_id", "held_out", predict("text").alias("p")).select("doc_id", "held_out", "p.*")
