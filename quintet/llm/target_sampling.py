"""A weighted random draw of documents that resemble a target set.

Words are hashed into a fixed number of buckets and counted in the documents and in
the target texts. An array with one gain per bucket scores a document; with Gumbel
noise on top, the highest scores are a draw without replacement in proportion to the
weights. The exact last score to draw is found by weighted medians: each partition
gives the median of the keys it has left, the median of these by partition size cuts
off at least a quarter of all keys, and this repeats until few are left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintet.llm.stored import stored
from quintet.operators.prefix import running_totals

#: Lower-cases A-Z; every other ASCII character but digits and letters parts words.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
#: The search for the last key to draw ends by sorting this many keys.
LAST_KEYS = 10_000
NO_ID = (1 << 63) - 1


def buckets(text: bytes | None, sizes: tuple[int, int], count: int) -> tuple[np.ndarray, int]:
    """The bucket of every run of ``sizes`` (shortest, longest) words, and the number of words."""
    words = (text or b"").translate(PLAIN).split()
    runs = words if sizes == (1, 1) else [
        b" ".join(words[i : i + n]) for n in range(sizes[0], sizes[1] + 1) for i in range(len(words) - n + 1)
    ]
    return np.fromiter(map(crc32, runs), np.int64, len(runs)) % count, len(words)


def bucket_counts(texts: DataFrame, sizes: tuple[int, int], count: int) -> np.ndarray:
    """Features in each bucket over all rows of ``texts`` (one binary column)."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(count, np.int64)
        for frame in frames:
            for text in frame["text"]:
                np.add.at(seen, buckets(text, sizes, count)[0], 1)
        yield pd.DataFrame({"bucket": np.flatnonzero(seen), "n": seen[seen > 0]})

    total = np.zeros(count, np.int64)
    rows = texts.mapInPandas(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for r in rows.collect():  # one row for each bucket, whatever the input
        total[r.bucket] = r.n
    return total


def bucket_gains(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over that in all documents, floored."""
    n, s, t = len(every), float(every.sum()), float(target.sum())
    return np.array(
        [math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(every.tolist(), target.tolist())],
        np.int64,
    )


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise from the id alone, in thousandths."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def _after(keys: np.ndarray, key: tuple | None) -> np.ndarray:
    """Which keys (a row for each part) come after ``key``; all, if there is none."""
    late, same = np.zeros(keys.shape[1], bool), np.ones(keys.shape[1], bool)
    for part, border in zip(keys, key or ()):
        late |= same & (part > border)
        same &= part == border
    return late if key else same


def _middle(keys: np.ndarray, weights: np.ndarray) -> tuple:
    """The key in the middle by weight."""
    order = np.lexsort(keys[::-1])
    upto = np.cumsum(weights[order])
    return tuple(keys[:, order[np.searchsorted(upto, (upto[-1] + 1) // 2)]].tolist())


def _key(values: tuple) -> Column:
    return F.struct(*[F.lit(x).cast("long").alias(n) for x, n in zip(values, "abc")])


def last_key(keys: DataFrame, k: int) -> tuple:
    """The ``k``-th key in ascending order of ``keys``, whose three long columns
    (a, b and c) are distinct as a whole; ``k`` lies between 1 and their number."""

    def halves(low: tuple | None, pivot: tuple | None, high: tuple | None) -> np.ndarray:
        """Per partition and side of the pivot: the side, the keys there and their median."""

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = [np.empty((3, 0), np.int64)]
            for frame in frames:
                part = frame.to_numpy(np.int64).T
                inside = _after(part, low)
                held.append(part[:, inside & ~_after(part, high) if high else inside])
            left = np.concatenate(held, axis=1)
            late = _after(left, pivot)
            for side in (False, True):
                some = left[:, late == side]
                if some.shape[1]:
                    middle = _middle(some, np.ones(some.shape[1], np.int64))
                    yield pd.DataFrame([[int(side), some.shape[1], *middle]], columns=["late", "n", "a", "b", "c"])

        rows = keys.mapInPandas(run, "late long, n long, a long, b long, c long").collect()
        return np.array([tuple(r) for r in rows], np.int64).reshape(-1, 5)

    low = high = None
    found = halves(None, None, None)
    while found[:, 1].sum() > LAST_KEYS:
        pivot = _middle(found[:, 2:].T, found[:, 1])
        sides = halves(low, pivot, high)
        early = sides[sides[:, 0] == 0]
        if k <= early[:, 1].sum():
            high, found = pivot, early
        else:
            low, found, k = pivot, sides[sides[:, 0] == 1], k - int(early[:, 1].sum())
    inside, key = F.lit(True), F.struct("a", "b", "c")
    if low:
        inside = inside & (key > _key(low))
    if high:
        inside = inside & (key <= _key(high))
    return sorted(tuple(r) for r in keys.where(inside).collect())[k - 1]


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, sizes: tuple[int, int] = (1, 1),
    count: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
) -> DataFrame:
    """Per document: doc_id, n_features, weight, score and rank (1, 2, ... from the
    highest score; null for documents that aren't drawn), all long.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn, rounded down; ties go to the smaller id. A null text counts as empty and
    weighs 0. A null id has noise of its own and comes last among ties; rows that share
    an id are drawn as separate documents. An empty table gives no rows, and without
    target texts the weights come from the documents alone.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(
            bucket_counts(texts.select("text"), sizes, count),
            bucket_counts(target.select(F.col(target_col).cast("binary").alias("text")), sizes, count),
        )
    )

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(texts), 3), np.int64)
        for i, text in enumerate(texts):
            found, n = buckets(text, sizes, count)
            out[i] = n, len(found), int(gains.value[found].sum()) // max(len(found), 1)
        return pd.DataFrame(out, columns=["n_words", "n_features", "weight"])

    weighed = texts.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*")
    scored = stored(
        weighed.select(
            "doc_id", "n_features", "weight", (F.col("weight") + _noise(F.col("doc_id"), seed)).alias("score"),
            (F.col("n_words") >= min_words).alias("eligible"), F.monotonically_increasing_id().alias("row"),
        ),
        "target_scores",
    )
    key = [(-F.col("score")).alias("a"), F.coalesce("doc_id", F.lit(NO_ID)).alias("b"), F.col("row").alias("c")]
    k = percent * scored.where("eligible").count() // 100
    result = ["doc_id", "n_features", "weight", "score"]
    if k == 0:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    last = last_key(scored.where("eligible").select(*key), k)
    drawn = F.col("eligible") & (F.struct(*key) <= _key(last))
    winners = running_totals(scored.where(drawn), key, "n_features").select(*result, F.col("position").alias("rank"))
    return winners.unionByName(scored.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank")))
