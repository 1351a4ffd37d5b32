"""Selection of documents that resemble a target set, by importance resampling.

Two generative models over hashed word n-grams are counted: one over documents
labelled as good, one over all documents. The log ratio of a document's
probabilities is its importance weight. Adding Gumbel noise and keeping the k
largest draws k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintet.llm.stored import stored
from quintet.operators.prefix import running_totals

FEATURES = 1 << 16
SEED = 7
#: Counts that pull each feature's ratio towards 1, so that n-grams too rare for the
#: labelled documents weigh little.
PRIOR = 20


def features(text: bytes | None) -> np.ndarray:
    """Hashed single words and word pairs, case kept."""
    words = (text or b"").split()
    one = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint64, len(words))
    two = one[:-1] * np.uint64(0x9E3779B1) + one[1:]
    mixed = np.concatenate([one, two]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(48)).astype(np.int64)


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, max_labels: int) -> DataFrame:
    """At most ``max_labels`` labelled ids, chosen by a hash of the id; of several labels
    for one id the lowest counts, and null labels don't."""
    rows = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("good")).dropna()
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels).groupBy("doc_id").agg(F.min("good").alias("good"))


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Per feature, the log of its share in good documents over its share in all.
    ``docs`` has text (binary) and good; counts cover every row."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, FEATURES), np.int64)
        for frame in frames:
            for text, good in zip(frame["text"], frame["good"] == 1):
                found = features(text)
                np.add.at(seen[0], found, 1)
                if good:
                    np.add.at(seen[1], found, 1)
        yield pd.DataFrame({"feature": np.arange(FEATURES), "every": seen[0], "target": seen[1]})

    rows = docs.mapInPandas(count, "feature int, every long, target long").groupBy("feature").agg(
        F.sum("every").alias("every"), F.sum("target").alias("target")
    )
    every, target = np.ones(FEATURES), np.zeros(FEATURES)
    for r in rows.collect():  # one row for each feature, whatever the input
        every[r.feature] += r.every
        target[r.feature] += r.target
    every /= every.sum()
    ratio = (target + PRIOR) / (target.sum() * every + PRIOR)
    return np.log(ratio / (ratio * every).sum())


def _border(scores: np.ndarray, good: np.ndarray) -> float:
    """The score from which on keeping makes the fewest errors on labelled documents,
    each class counting alike; the middle of the gap around it."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(scores)
    s, g = scores[order], good[order]
    lost = np.concatenate([[0], np.cumsum(g)]) / g.sum()
    caught = np.concatenate([[0], np.cumsum(~g)]) / (~g).sum()
    at = int(np.argmin(lost - caught))
    return -np.inf if at == 0 else float(s[at - 1] + s[min(at, len(s) - 1)]) / 2


def _labelled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_labels: int) -> DataFrame:
    """doc_id, text and, for a labelled document, its label: as ``model`` in the half that
    makes the target model, as ``border`` in the other half, which finds the border."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    model_half = F.xxhash64("doc_id", F.lit(SEED + 1)) % 2 == 0
    return rows.join(F.broadcast(labelled_sample(labels, "doc_id", label_col, max_labels)), "doc_id", "left").select(
        "doc_id", "text", F.when(model_half, F.col("good")).alias("model"), F.when(~model_half, F.col("good")).alias("border")
    )


def _drawn(rows: DataFrame, ratios: Broadcast, extra: list[str]) -> DataFrame:
    """``rows`` (doc_id, text and ``extra``) with log_weight and draw, without the text."""

    @F.pandas_udf("double")
    def weight(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratios.value[features(x)].sum()) for x in texts], dtype="float64")

    even = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 11) + 0.5) / float(1 << 53)
    weighed = rows.select("doc_id", *extra, weight("text").alias("log_weight"))
    return weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(even)))


def _fitted(labelled: DataFrame) -> Broadcast:
    return labelled.sparkSession.sparkContext.broadcast(log_ratios(labelled.select("text", F.col("model").alias("good"))))


def _border_draw(drawn: DataFrame, max_labels: int) -> float:
    known = drawn.where("border is not null").select("draw", "border").limit(2 * max_labels).toPandas()
    return _border(known["draw"].to_numpy(float), known["border"].to_numpy(float) == 1)


def select_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_labels: int = 20_000, k: int | None = None,
) -> DataFrame:
    """Per document: doc_id, log_weight, draw (the weight with its Gumbel noise) and
    kept, true for the ``k`` largest draws. ``labels`` has doc_id and ``label_col``.

    Without ``k``, it is the number of documents whose draw exceeds the border that
    best parts the labelled documents. At most ``max_labels`` labelled documents are
    used for the target model and the border; the counts of all text and the
    selection cover every document. The noise depends on the id alone, so rows that
    repeat an id and text tie; exactly ``k`` are kept all the same. Null and empty
    texts have weight 0. Without ``k``, all are kept where labels of one kind are missing.
    """
    rows = _labelled(docs, labels, id_col, text_col, label_col, max_labels)
    drawn = stored(_drawn(rows, _fitted(rows), ["border"]), "importance")
    if k is None:
        kept = F.col("draw") >= F.lit(_border_draw(drawn, max_labels))
    else:
        order = [F.desc("draw"), F.col("doc_id"), F.col("row")]
        drawn = running_totals(drawn.withColumn("row", F.monotonically_increasing_id()), order, "log_weight")
        kept = F.col("position") <= k
    return drawn.select("doc_id", "log_weight", "draw", kept.alias("kept"))


def selected_rows(
    docs: DataFrame, labels: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", max_labels: int = 20_000,
) -> DataFrame:
    """The rows of ``docs`` whose draw exceeds the border, as in :func:`select_documents`.

    Both models and the border come from ``known``, the documents as they were before
    any selection: once others have removed most bad documents, the few labels left
    in ``docs`` say nothing about where bad ones begin.
    """
    labelled = _labelled(known, labels, id_col, text_col, label_col, max_labels)
    ratios = _fitted(labelled)
    least = _border_draw(_drawn(labelled.where("border is not null"), ratios, ["border"]), max_labels)
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"), F.struct("*").alias("row")
    )
    return _drawn(rows, ratios, ["row"]).where(F.col("draw") >= F.lit(float(least))).select("row.*")
