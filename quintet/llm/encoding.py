"""Token ids of whole texts through a table of words already encoded.

A word-level vocabulary encodes what stands between blanks by itself, so a text's
ids are those of its words in a row. Many texts are cut into words together, as Arrow
columns, and each different word is looked up once for all of them. Each Python worker
keeps the words it has met lately, up to a fixed number.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc

#: Words a worker keeps unless told otherwise.
KEPT_WORDS = 600_000
#: Bytes of text whose words are looked up together.
BATCH_BYTES = 8 << 20
#: Marks that are encoded by themselves after a word of letters.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Letters that a vocabulary's rules only lower-case and never join with a mark after them.
LETTERS = "^[A-Za-zªµºÀ-ÖØ-öø-ÿ]+"
NOTHING = pa.scalar(b"", pa.large_binary())


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds:
    """Words (UTF-8) and their ids as little-endian unsigned 32-bit integers.

    ``encode`` gives the ids for a list of words. Once half of ``kept_words`` are new, the
    words that weren't used since the last time are forgotten."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], kept_words: int = KEPT_WORDS):
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._encode = encode
        self._kept_words = kept_words

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The ids of some different words."""
        if len(self._known) >= self._kept_words // 2:
            self._older, self._known = self._known, {}
        known, older = self._known, self._older
        different = words.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        missing = [w for w in different if w not in known]
        known.update((w, older[w]) for w in missing if w in older)
        new = [w for w in missing if w not in older]
        known.update(zip(new, self._encode([w.decode("utf-8", "replace") for w in new])))
        return pa.array([known[w] for w in different], pa.large_binary())

    def _of_words(self, words: pa.Array) -> pa.Array:
        """The ids of different words. Words of letters are looked up in lower case and marks
        after them by themselves, so that one entry serves many spellings."""
        letters = pc.ascii_rtrim(words, MARKS)
        plain = pc.match_substring_regex(letters, f"{LETTERS}$")
        firsts = pc.if_else(plain, pc.ascii_lower(letters), words)
        marks = pc.if_else(plain, pc.replace_substring_regex(words, LETTERS, ""), "")
        parts = pa.concat_arrays([firsts, marks]).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], NOTHING)

    def texts(self, texts: Sequence[bytes | None]) -> Iterator[bytes]:
        """The ids of whole texts, one after the other."""
        at = 0
        while at < len(texts):
            some, size = [], 0
            while at < len(texts) and size < BATCH_BYTES:
                some.append(texts[at] or b"")
                size += len(some[-1])
                at += 1
            words = pc.ascii_split_whitespace(pa.array(some, pa.binary()).view(pa.string()))
            places = words.flatten().dictionary_encode()
            ids = self._of_words(places.dictionary).take(places.indices)
            yield from pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), NOTHING).to_pylist()


#: Characters that a byte-level vocabulary writes bytes with: printed ones stand for themselves.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTED)}


def one_piece(word: str) -> str | None:
    """The byte-level characters of a word that the vocabulary's rules only lower-case and
    leave in one piece; nothing for other words."""
    if not word.isalpha():
        return None
    if word.isascii():
        return word.lower()
    return word.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS) if max(word) < "Ā" else None


_OPEN: dict[str, WordIds] = {}


def library_ids(vocabulary: str) -> WordIds:
    """Word ids by the ``tokenizers`` library; one table for each worker and file."""
    if vocabulary not in _OPEN:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = tokenizer.model

        def encode(words: list[str]) -> Iterator[bytes]:
            for word in words:
                piece = one_piece(word)
                # The model alone takes half the time of the whole chain of rules.
                ids = [t.id for t in model.tokenize(piece)] if piece else tokenizer.encode(word, add_special_tokens=False).ids
                yield packed(ids)

        _OPEN[vocabulary] = WordIds(encode)
    return _OPEN[vocabulary]
