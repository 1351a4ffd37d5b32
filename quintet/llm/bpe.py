"""Byte-pair encoding by dynamic programming over a word's prefixes.

For every prefix of a word exactly one token can stand last in its encoding. An
automaton over the vocabulary reports all tokens that end at each position; the
one whose predecessor it stays apart from under the merge rules is stored, and
the stored tokens, followed back from the end, are the exact encoding. Two tokens
stay apart if no merge can take place across their border while both are built up.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quintet.llm.encoding import WordIds, one_piece, packed

#: Stands for the vocabulary's end-of-word suffix; byte-level text never holds it.
END = "\n"
#: Words a worker keeps; a new one costs more here than with the library.
KEPT_WORDS = 600_000
#: Pair tests a worker keeps.
KEPT_PAIRS = 500_000


class PrefixEncoder:
    """Encodes with a word-level byte-pair vocabulary file. The file's own normalizer
    and splitting rules cut a text into the pieces that merges apply to."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as f:
            spec = json.load(f)
        self.rules = Tokenizer.from_file(vocabulary)
        self.suffix = spec["model"]["end_of_word_suffix"]
        self.ids = {self._marked(t): i for t, i in spec["model"]["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.rank = {(self._marked(a), self._marked(b)): n for n, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})")
        self.names = {i: t for t, i in spec["model"]["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.apart: dict[tuple[str, str], bool] = {}
        self.built: dict[str, tuple[bool, list, list]] = {}
        self.tokens = ahocorasick.Automaton()
        for token in self.ids:
            self.tokens.add_word(token, token)
        self.tokens.make_automaton()

    def _marked(self, token: str) -> str:
        return token[: -len(self.suffix)] + END if token.endswith(self.suffix) and token != self.suffix else token

    def _built(self, token: str) -> tuple[bool, list, list]:
        """Whether merging a token's characters gives the token, and the parts that
        stand at its left and at its right edge on the way, each with the rank of
        the merge that takes it up."""
        parts = [(c, None, None, 0) for c in token]
        if len(token) > 1 and token[-1] == END:
            parts[-2:] = [(token[-2:], None, None, 0)]
        while len(parts) > 1:
            ranks = [self.rank.get((p[0], q[0]), len(self.rank)) for p, q in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == len(self.rank):
                return False, [], []
            at = ranks.index(lowest)
            p, q = parts[at : at + 2]
            parts[at : at + 2] = [(p[0] + q[0], p, q, lowest)]
        edges = []
        for side in (1, 2):
            edge, part, taken = [], parts[0], len(self.rank)
            while part is not None:
                edge.append((part[0], taken))
                part, taken = part[side], part[3]
            edges.append(edge)
        return True, *edges

    def _edges(self, token: str) -> tuple[bool, list, list]:
        if token not in self.built:
            self.built[token] = self._built(token)
        return self.built[token]

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether ``a`` and then ``b`` is how their joined text is encoded; with an
        empty ``a``, whether ``b`` results from merging at all."""
        if len(self.apart) >= KEPT_PAIRS:
            self.apart.clear()
        fits, left, _ = self._edges(b)
        if fits and a:
            # Of two equal merges the one further left comes first.
            fits = not any(
                (rank := self.rank.get((x, y))) is not None and rank < x_taken and rank <= y_taken
                for x, x_taken in self._edges(a)[2]
                for y, y_taken in left
            )
        self.apart[a, b] = fits
        return fits

    def piece(self, text: str) -> list[int]:
        """Ids of one piece in byte-level characters, without its end mark."""
        word = text + END
        last: list[str | None] = [None] * len(word)
        known = self.apart.get
        for end, token in self.tokens.iter(word):
            before = end - len(token)
            previous = last[before] if before >= 0 else ""
            if previous is not None:
                fits = known((previous, token))
                if fits or (fits is None and self.stay_apart(previous, token)):
                    last[end] = token
        ids, at = [], len(word) - 1
        while at >= 0:
            ids.append(self.ids[last[at]])
            at -= len(last[at])
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; strings of special tokens in it count as those tokens."""
        ids: list[int] = []
        for part in self.specials.split(text):
            if part in self.special:
                ids.append(self.special[part])
            elif piece := one_piece(part):
                ids += self.piece(piece)
            elif part:
                cut = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))
                ids += [i for piece, _ in cut for i in self.piece(piece)]
        return ids


_OPEN: dict[str, tuple[WordIds, np.ndarray]] = {}


def _encoder(vocabulary: str) -> tuple[WordIds, np.ndarray]:
    """The word table and the token texts by id; one for each worker and file."""
    if vocabulary not in _OPEN:
        encoder = PrefixEncoder(vocabulary)
        names = np.array([encoder.names.get(i, "").encode() for i in range(max(encoder.names) + 1)], object)
        _OPEN[vocabulary] = WordIds(lambda words: (packed(encoder.encode(w)) for w in words), KEPT_WORDS), names
    return _OPEN[vocabulary]


def _encoded(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, columns: Callable, schema: str) -> DataFrame:
    """doc_id and what ``columns`` makes of the ids of some texts and the token texts."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, names = _encoder(vocabulary)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], **columns(list(words.texts(frame["text"])), names)})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {schema}")


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids): the ids of every whole text, as little-endian unsigned 32-bit
    integers in one binary value. A null or empty text has none."""
    return _encoded(docs, vocabulary, id_col, text_col, lambda ids, _: {"ids": ids}, "ids binary")


def decode_ids(ids: bytes, names: np.ndarray) -> bytes:
    """The text of ids in UTF-8. The vocabulary has no decoder of its own, so token
    texts are joined by blanks, end-of-word marks included."""
    return b" ".join(names[np.frombuffer(ids, "<u4")].tolist())


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, text) from the result of :func:`encode`."""

    @F.pandas_udf("binary")
    def text(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: decode_ids(x, _encoder(vocabulary)[1]))

    return encoded.select("doc_id", text("ids").cast("string").alias("text"))


def round_trip_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_tokens and the SHA-256 of its ids and of their decoded
    text, all from the pass that encodes it. Rows that share an id stay apart."""

    def digests(ids: list[bytes], names: np.ndarray) -> dict[str, list]:
        return {
            "n_tokens": [len(x) // 4 for x in ids],
            "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
            "decoded_sha256": [hashlib.sha256(decode_ids(x, names)).hexdigest() for x in ids],
        }

    return _encoded(docs, vocabulary, id_col, text_col, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
