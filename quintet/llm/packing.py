"""Packing documents into training sequences of several permitted lengths.

Documents are packed whole, longest first, each into the open sequence with the
least room that still takes it. Where none does, a new one is opened, of the permitted
length that costs least for each token that the waiting documents would put in it.
Finally every sequence is cut down to the smallest permitted length that holds its
contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintet.llm.encoding import library_ids
from quintet.llm.stored import stored

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Cost of a sequence besides its length, in tokens.
SEQUENCE_COST = 16
#: Documents packed together in one task.
GROUP_DOCS = 50_000


def cheapest_size(n: int, capacities: tuple[int, ...], waiting: list[int], lengths: int) -> int:
    """The permitted length to open for an item of ``n`` tokens: the one that costs least for
    each token it would hold if the longest waiting items that fit were put in at once.

    ``waiting`` counts the items of each length; bit l of ``lengths`` is set if it has any."""
    best = None
    for size in capacities:
        if size < n:
            continue
        room, below = size - n, lengths
        while below := below & ((2 << room) - 1):
            longest = below.bit_length() - 1
            room -= longest * min(waiting[longest], room // longest)
            below ^= 1 << longest
        held = size - room
        cost = (next(c for c in capacities if c >= held) + SEQUENCE_COST) / held
        if best is None or cost <= best[0]:
            best = cost, size
    return best[1]


def pack(lengths: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """(sequence of each item, length of each sequence). ``lengths`` are from 1 to the
    largest capacity."""
    room_of: dict[int, list[int]] = {}  # room left -> open sequences
    rooms = 0  # bit r is set while a sequence has room r
    waiting = np.bincount(lengths, minlength=capacities[-1] + 1).tolist()
    unplaced = sum(1 << n for n, count in enumerate(waiting) if count)
    used: list[int] = []
    place = np.empty(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[item])
        waiting[n] -= 1
        if not waiting[n]:
            unplaced ^= 1 << n
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            at = room_of[room].pop()
            if not room_of[room]:
                rooms ^= 1 << room
        else:
            room, at = cheapest_size(n, capacities, waiting, unplaced), len(used)
            used.append(0)
        used[at] += n
        place[item] = at
        if room > n:
            room_of.setdefault(room - n, []).append(at)
            rooms |= 1 << (room - n)
    sizes = np.array(capacities)
    return place, sizes[np.searchsorted(sizes, np.array(used, np.int64))]


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens) with one end token for each document; a null text has that alone."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(x) // 4 + 1 for x in library_ids(vocabulary).texts(texts)], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), count(F.col(text_col).cast("binary")).alias("n_tokens"))


def pack_documents(counts: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Places every token of ``counts`` (doc_id, n_tokens) in a sequence.

    One row per piece: doc_id, doc_start and n_tokens (the piece's tokens within the
    document), sequence_id, position in the sequence, and capacity, the sequence's
    permitted length. Only documents over the largest capacity are cut, into full
    sequences and a rest that is packed like a document. Rows with one doc_id are
    packed as separate documents. An empty table gives no rows.
    """
    capacities = tuple(sorted(capacities))
    longest = capacities[-1]
    counts = stored(counts, "token_counts")
    groups = max(1, -(-counts.count() // GROUP_DOCS))
    group = F.pmod(F.xxhash64("doc_id", "n_tokens", F.monotonically_increasing_id()), F.lit(groups)).cast("int")
    dealt = counts.withColumn("group", group).repartitionById(groups, F.col("group")) if groups > 1 else (
        counts.withColumn("group", F.lit(0)).coalesce(1)
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs = pd.concat([pd.DataFrame({"doc_id": [], "n_tokens": [], "group": []}), *frames], ignore_index=True)
        if not len(docs):
            return
        docs = docs.sort_values(["doc_id", "n_tokens"], kind="stable", ignore_index=True)
        n = docs["n_tokens"].to_numpy(np.int64)
        rest = (n - 1) % longest + 1
        place, sizes = pack(rest, capacities)
        first = int(docs["group"].iloc[0]) << 40
        order = np.argsort(place, kind="stable")
        upto = np.cumsum(rest[order])
        begins = np.concatenate([[True], place[order][1:] != place[order][:-1]])
        position = np.empty(len(n), np.int64)
        position[order] = upto - rest[order] - np.repeat((upto - rest[order])[begins], np.diff(np.append(np.flatnonzero(begins), len(n))))
        yield pd.DataFrame(
            {
                "doc_id": docs["doc_id"], "doc_start": n - rest, "n_tokens": rest, "sequence_id": first + place,
                "position": position, "capacity": sizes[place],
            }
        )
        full = (n - rest) // longest
        owner = np.repeat(np.arange(len(n)), full)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
        yield pd.DataFrame(
            {
                "doc_id": docs["doc_id"].to_numpy()[owner], "doc_start": number * longest, "n_tokens": longest,
                "sequence_id": first + len(sizes) + np.arange(len(owner)), "position": 0, "capacity": longest,
            }
        )

    kind = counts.schema["doc_id"].dataType.simpleString()
    return dealt.mapInPandas(
        run, f"doc_id {kind}, doc_start long, n_tokens long, sequence_id long, position long, capacity long"
    )
