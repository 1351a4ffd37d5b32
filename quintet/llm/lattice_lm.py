"""Document log probabilities from a subword lattice.

The pieces of an existing vocabulary are weighted by their share in the distinct
words of the training documents, which new words resemble most. A word's probability is the sum over all its segmentations into
pieces, found by a forward recursion over its bytes in log space. It is mixed
with the word's own share in training; the weight of the spelling is the share of
words seen once, which estimates how often a new word turns up.

A document keeps to its language and subject. So its words are not drawn from
these shares directly but from shares of its own, which scatter around them as a
Dirichlet distribution; its probability is the integral over all such shares.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintet.llm.stored import stored

#: Words scored where the text is read; rarer ones are joined.
FREQUENT_WORDS = 100_000
#: Distinct words a task counts before it passes them on.
COUNTED_WORDS = 400_000
#: Words up to this many bytes are scored together, by length.
SHORT = 64
FACTOR = 0x100000001B3
#: How closely a document's word shares keep to those of all training text.
CONCENTRATION = 2000.0
#: Stands for the end of a document; no word is empty.
END = b""


@dataclass
class Lattice:
    """Log probabilities of pieces, as UTF-8 with a blank for the start of a word."""

    pieces: dict[bytes, float]

    def __post_init__(self):
        keys = np.array([self._hash(p) for p in self.pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.values = keys[order], np.array(list(self.pieces.values()))[order]
        self.longest = max(map(len, self.pieces))

    @staticmethod
    def _hash(piece: bytes) -> int:
        h = 0
        for b in piece:
            h = (h * FACTOR + b + 1) % (1 << 64)
        return h

    def score(self, words: list[bytes]) -> np.ndarray:
        """The natural log probability of each word's spelling; 0 for the empty word."""
        out = np.zeros(len(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for size in np.unique(sizes[sizes > 0]).tolist():
            at = np.flatnonzero(sizes == size)
            if size > SHORT:
                out[at] = [self._one(b" " + words[i]) for i in at]
            else:
                out[at] = self._same_length(self._rows(words, at))
        return out

    @staticmethod
    def _rows(words: list[bytes], at: np.ndarray) -> np.ndarray:
        return np.frombuffer(b"".join(b" " + words[i] for i in at), np.uint8).reshape(len(at), -1)

    def _same_length(self, text: np.ndarray) -> np.ndarray:
        """The forward recursion over words of one length."""
        n, size = text.shape
        power = np.array([pow(FACTOR, i, 1 << 64) for i in range(size + 1)], np.uint64)
        hashes = np.zeros((size + 1, n), np.uint64)
        for i in range(size):
            hashes[i + 1] = hashes[i] * np.uint64(FACTOR) + text[:, i] + np.uint64(1)
        forward = np.full((size + 1, n), -np.inf)
        forward[0] = 0
        for end in range(1, size + 1):
            for start in range(max(0, end - self.longest), end):
                key = hashes[end] - hashes[start] * power[end - start]
                found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                hit = np.flatnonzero(self.keys[found] == key)
                if len(hit):
                    piece = found[hit]
                    forward[end, hit] = np.logaddexp(forward[end, hit], forward[start, hit] + self.values[piece])
        return forward[-1]

    def _one(self, text: bytes) -> float:
        forward = [0.0]
        for end in range(1, len(text) + 1):
            arcs = [
                forward[start] + self.pieces[text[start:end]]
                for start in range(max(0, end - self.longest), end)
                if text[start:end] in self.pieces
            ]
            most = max(arcs)
            forward.append(most + math.log(sum(math.exp(x - most) for x in arcs)))
        return forward[-1]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series eight places further on, taken back by the product of the places."""
    z, product = x + 8, x.copy()
    for k in range(1, 8):
        product = product * (x + k)
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) - np.log(product)


def drawn(log10_share: np.ndarray, times: np.ndarray) -> np.ndarray:
    """A word's factor, as a base 10 logarithm, in the probability of a document that
    has it ``times`` times; a share of 1 gives the divisor for all its words."""
    x = CONCENTRATION * 10.0**log10_share
    # The first occurrence adds the share itself, taken as a logarithm: that of a long new word is too small for a float.
    once = math.log(CONCENTRATION) + math.log(10) * log10_share
    return np.where(times == 1, once, once + _log_gamma(x + times) - _log_gamma(x + 1)) / math.log(10)


def _words(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the binary column ``text``, document ends included."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(_words(text))
                if len(seen) > COUNTED_WORDS:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_lattice(words: DataFrame, vocabulary: str) -> Lattice:
    """Weights the pieces of a sentencepiece file by how often its own segmentation
    of the distinct words uses them. Every single byte stays possible."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=vocabulary)
        seen = np.zeros(model.get_piece_size(), np.int64)
        for frame in frames:
            cut = model.encode([w.decode("utf-8", "replace") for w in frame["word"]], num_threads=1)
            sizes = np.fromiter(map(len, cut), np.int64, len(cut))
            np.add.at(seen, np.fromiter((i for ids in cut for i in ids), np.int64, int(sizes.sum())), 1)
        yield pd.DataFrame({"piece": np.arange(len(seen)), "n": seen})

    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary)
    counts = {bytes([b]): 0.5 for b in range(256)}
    rows = words.mapInPandas(count, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    used = {r.piece: r.n for r in rows}  # one entry for each piece of the vocabulary
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i):
            continue
        name = model.id_to_piece(i)
        piece = bytes([int(name[3:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
        counts[piece] = counts.get(piece, 0.5) + used.get(i, 0)
    total = sum(counts.values())
    return Lattice({p: math.log(n / total) for p, n in counts.items()})


def _frequent_from(words: DataFrame) -> int:
    """The count from which on there are at most ``FREQUENT_WORDS`` words, found in
    steps of an eighth of a doubling, so few rows reach the driver."""
    step = F.floor(F.log2("n") * 8).cast("int")
    sizes = words.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("n")).collect()
    total, least = 0, 1 << 62
    for r in sorted(sizes, key=lambda r: -r.step):
        total += r.words
        if total > FREQUENT_WORDS:
            break
        least = r.n
    return least


def score_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score,
    the base 10 log probabilities under smoothed word counts and under the lattice.

    Documents whose id has CRC-32 remainder 2 by 7 are held out from training; a
    null id counts as the empty text. Words are lower-cased in A-Z and parted by
    ASCII white space; an end follows each document, also a null or empty one.
    """
    spark = docs.sparkSession
    remainder = F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 7
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (remainder == 2).alias("held_out"), F.col(text_col).cast("binary").alias("text")
    )
    counted = stored(count_words(rows.where("not held_out")), "word_counts")
    n, v, once = counted.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count(F.when(F.col("n") == 1, 1))
    ).first()
    shared = spark.sparkContext.broadcast(fit_lattice(counted, vocabulary))
    new = (once + 1) / (n + 2)

    @F.pandas_udf("double")
    def spelling(words: pd.Series) -> pd.Series:
        there = words.notna().to_numpy()
        out = np.zeros(len(words))
        out[there] = shared.value.score(words[there].tolist())
        return pd.Series(out)

    @F.pandas_udf("double")
    def factor(share: pd.Series, times: pd.Series) -> pd.Series:
        return pd.Series(drawn(share.to_numpy(float), times.to_numpy(float)))

    def base(count):
        return F.log10((count + 1) / float(n + v + 1))

    known = stored(
        counted.withColumn("spelled", spelling("word")).select(
            "word", "n", base(F.col("n")).alias("base"),
            F.log10((1 - new) * F.col("n") / float(max(n, 1)) + F.when(F.length("word") > 0, new * F.exp("spelled")).otherwise(0.0)).alias("score"),
        ),
        "word_scores",
    )
    frequent = known.where(F.col("n") >= _frequent_from(known)).select("word", "base", "score").toPandas()
    table = spark.sparkContext.broadcast(
        ({bytes(w): i for i, w in enumerate(frequent["word"])}, frequent["base"].to_numpy(float), frequent["score"].to_numpy(float))
    )

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, base_of, score_of = table.value
        for frame in frames:
            out = []
            for doc_id, held_out, number, text in frame.itertuples(index=False, name=None):
                words = _words(text)
                at = np.fromiter((places.get(w, -1) for w in words), np.int64, len(words))
                found = at[at >= 0]
                rest = Counter(words[i] for i in np.flatnonzero(at < 0).tolist())
                kinds, times = np.unique(found, return_counts=True)
                score = drawn(score_of[kinds], times).sum() - drawn(np.zeros(1), np.array([len(words)]))[0]
                out.append((doc_id, held_out, number, len(words), len(found), base_of[found].sum(), score, list(rest), list(rest.values())))
            yield pd.DataFrame(out, columns=["doc_id", "held_out", "number", "n_tokens", "n_known", "base", "score", "words", "times"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    partial = stored(
        rows.select("doc_id", "held_out", F.monotonically_increasing_id().alias("number"), "text").mapInPandas(
            read,
            f"doc_id {kind}, held_out boolean, number long, n_tokens long, n_known long, base double, score double, "
            "words array<binary>, times array<long>",
        ),
        "document_scores",
    )
    rare = partial.select("number", F.explode(F.arrays_zip("words", "times")).alias("w")).select(
        "number", F.col("w.words").alias("word"), F.col("w.times").alias("times")
    )
    joined = rare.join(known, "word", "left").withColumn("spelled", spelling(F.when(F.col("n").isNull(), F.col("word"))))
    unseen = math.log10(new) + F.col("spelled") / math.log(10)
    rest = joined.groupBy("number").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("more_known"),
        F.sum(F.col("times") * F.coalesce("base", base(F.lit(0)))).alias("more_base"),
        F.sum(factor(F.coalesce("score", unseen), F.col("times"))).alias("more_score"),
    )

    def total(name: str):
        return F.col(name) + F.coalesce(F.col(f"more_{name}"), F.lit(0.0))

    return partial.drop("words", "times").join(rest, "number", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), total("base").alias("base_score"), total("score").alias("score"),
    )
