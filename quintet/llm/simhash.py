"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``max_bits`` differing bits are linked. The 64 bits are cut
into segments on a ring. Where two fingerprints differ in at most t bits over m
segments, some chain of consecutive segments keeps every one of its prefixes of
length l within l * t / m differences. So a pair only has to be looked for where
the first segments of a chain agree and the next ones differ in few: each
fingerprint is filed under the exact segments that this leaves, and what meets
there must keep its chain's budgets before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintet.llm.components import connected_components
from quintet.llm.stored import stored

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once.
CHUNK = 1 << 15
#: Fingerprints of one file that are compared in one task.
BLOCK = 8192
#: Length of the chains that candidates are filed by.
CHAIN = 5


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, as a signed 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = ends - np.fromiter(map(len, words), np.int64, len(words)) - 1
    k = min(shingle_words, len(words))
    first, last = starts[: len(words) - k + 1].tolist(), (ends[k - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first, last)), np.uint64, len(first))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(majority.view(np.int64)[0])


def _fingerprint_of(text_col: str, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return of(F.col(text_col).cast("binary"))


def _segment_masks(count: int) -> list[int]:
    cuts = [BITS * i // count for i in range(count + 1)]
    return [((1 << cuts[i + 1]) - 1) ^ ((1 << cuts[i]) - 1) for i in range(count)]


def filing_masks(max_bits: int) -> list[tuple[int, int, int]]:
    """(mask of the bits that must agree, mask of the chain, differences the chain may hold)."""
    count = 2 * (max_bits + 1)
    segments, length = _segment_masks(count), min(CHAIN, count)
    exact = next((n - 1 for n in range(1, length + 1) if n * max_bits // count > 0), length)
    budget = length * max_bits // count
    out = []
    for start in range(count):
        chain = [segments[(start + i) % count] for i in range(length)]
        for more in combinations(chain[exact:], length - exact - budget):
            out.append((sum(chain[:exact]) + sum(more), sum(chain), budget))
    return out


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _stars(fps: np.ndarray, chain: int, budget: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints within ``max_bits`` of each other: a
    breadth-first walk gives one link for each fingerprint reached, not every pair."""
    left, links = fps, []
    while len(left):
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            node, frontier = frontier[0], frontier[1:]
            differ = node ^ left
            near = np.bitwise_count(differ & np.uint64(chain)) <= budget
            near[near] = np.bitwise_count(differ[near]) <= max_bits
            if near.any():
                links += [(node, x) for x in left[near]]
                frontier, left = np.concatenate([frontier, left[near]]), left[~near]
    return links


def _linked(frames: Iterator[pd.DataFrame], masks: list[tuple[int, int, int]], max_bits: int) -> Iterator[pd.DataFrame]:
    """Rows come sorted by (mask, key, block); each run of equal ones is a file."""
    rest = None
    for frame in frames:
        rows = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        edge = _run_starts(rows)
        rest = rows.iloc[edge[-1] :] if len(edge) else rows
        yield from _files(rows.iloc[: edge[-1]] if len(edge) else rows[:0], edge, masks, max_bits)
    if rest is not None and len(rest):
        yield from _files(rest, _run_starts(rest), masks, max_bits)


def _run_starts(rows: pd.DataFrame) -> np.ndarray:
    keys = [rows[c].to_numpy() for c in ("mask", "key", "block")]
    new = np.ones(len(rows), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _files(rows: pd.DataFrame, starts: np.ndarray, masks, max_bits: int) -> Iterator[pd.DataFrame]:
    fps, mask = rows["fp"].to_numpy().view(np.uint64), rows["mask"].to_numpy()
    starts = starts[starts < len(rows)]
    ends = np.append(starts[1:], len(rows))
    links: list[tuple[int, int]] = []
    for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
        _, chain, budget = masks[mask[a]]
        links += _stars(fps[a:b], chain, budget, max_bits)
    if links:
        yield pd.DataFrame(np.array(links, np.uint64).view(np.int64), columns=["a", "b"])


def linked_fingerprints(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fp`` within ``max_bits``
    differing bits. A file with more than ``BLOCK`` fingerprints is cut into blocks
    and every pair of blocks is compared in a task of its own."""
    masks = filing_masks(max_bits)
    filed = fps.select(
        "fp",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, (m, _, _) in enumerate(masks)])
        ).alias("at"),
    ).select("fp", "at.*")
    large = (
        filed.groupBy("mask", "key").count().where(F.col("count") > BLOCK)
        .select("mask", "key", F.ceil(F.col("count") * 2 / BLOCK).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
    )
    blocked = filed.join(large, ["mask", "key"], "left").select(
        "mask", "key", "fp", F.explode(F.coalesce(pairs, F.array(F.lit(0)))).alias("block")
    )
    sorted_files = blocked.repartition("mask", "key", "block").sortWithinPartitions("mask", "key", "block")
    return sorted_files.mapInPandas(partial(_linked, masks=masks, max_bits=max_bits), "a long, b long")


def fingerprint_groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """(fp, root): the group of every distinct fingerprint ``fp`` of ``rows``."""
    distinct = stored(rows.select("fp").distinct(), "distinct_fingerprints")
    roots = connected_components(linked_fingerprints(distinct, max_bits))
    return distinct.join(roots, distinct.fp == roots.node, "left").select("fp", F.coalesce("root", "fp").alias("root"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Per row: doc_id, fingerprint (16 hex digits) and component_id, the smallest id
    among the documents reachable by links. Equal texts share a fingerprint and are
    compared once. A text without words, or a null one, has fingerprint 0. Null ids
    are grouped like others but never name a group that has another id; a group of
    null ids alone has a null component_id."""
    rows = stored(
        docs.select(F.col(id_col).alias("doc_id"), _fingerprint_of(text_col, shingle_words).alias("fp")), "fingerprints"
    )
    least = rows.groupBy("fp").agg(F.min("doc_id").alias("least"))
    placed = stored(fingerprint_groups(rows, max_bits).join(least, "fp"), "fingerprint_groups")
    groups = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(groups, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the
    smallest id stays, of repeated rows one; null ids come last."""
    numbered = stored(
        docs.select(
            F.struct("*").alias("row"), F.col(id_col).alias("doc_id"),
            _fingerprint_of(text_col, shingle_words).alias("fp"), F.monotonically_increasing_id().alias("number"),
        ),
        "fingerprinted_rows",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "number"))
    least = numbered.groupBy("fp").agg(first.alias("first"))
    chosen = fingerprint_groups(numbered, max_bits).join(least, "fp").groupBy("root").agg(F.min("first").alias("first"))
    return numbered.join(chosen.select("first.number"), "number", "left_semi").select("row.*")
