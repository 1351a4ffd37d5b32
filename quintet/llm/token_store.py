"""Token ids in compressed binary blocks with short-document access.

One zstandard dictionary is trained on the serialized ids of a bounded sample and
shared by all documents, so each document can be compressed by itself and still
be small. Documents are written in id order in blocks; a block row holds the
compressed documents one after the other, the hash of the dictionary they need,
and an index of ids, offsets and lengths, which Parquet reads without the data.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quintet.llm.encoding import library_ids
from quintet.sources.store import TableStore

#: Compressed bytes after which a block is closed.
BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 8 << 10
BLOCK_SCHEMA = (
    "bucket int, block int, dictionary string, data binary, n_ids long, doc_ids array<long>, "
    "starts array<long>, lengths array<long>, ends array<long>"
)


def _serialized(ids: bytes) -> bytes:
    """Ids below 65,536 take two bytes instead of four; the first byte tells which."""
    wide = np.frombuffer(ids, "<u4")
    return b"\x02" + wide.astype("<u2").tobytes() if wide.max(initial=0) < 1 << 16 else b"\x04" + ids


def _ids(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u2" if data[0] == 2 else "<u4", offset=1).astype("<u4")


def train_dictionary(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, sample_docs: int = 2000) -> bytes:
    """A dictionary from the first 8 KB of the serialized ids of ``sample_docs``
    documents, chosen by a hash of their ids. Too few documents give an empty one."""
    chosen = docs.select(F.col(id_col).alias("i")).orderBy(F.xxhash64("i"), "i").limit(sample_docs).distinct()
    texts = docs.select(F.col(id_col).alias("i"), F.col(text_col).cast("binary").alias("t")).join(
        F.broadcast(chosen), "i"
    )

    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = library_ids(vocabulary)
        for frame in frames:
            yield pd.DataFrame({"s": [_serialized(x)[:SAMPLE_BYTES] for x in words.texts(frame["t"])]})

    samples = [bytes(r.s) for r in texts.mapInPandas(sample, "s binary").limit(2 * sample_docs).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_tokens(
    docs: DataFrame, vocabulary: str, path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1
) -> None:
    """Writes the ids of every whole text, each closed by ``end_id``, to
    ``path``/blocks and the dictionary to ``path``/dictionary. A null text has the
    end id alone. Null document ids come first; rows of one id follow each other."""
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, vocabulary, id_col, text_col)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, dictionary binary").write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(dictionary)
    closing = np.array([end_id], "<u4").tobytes()

    def compress(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = library_ids(vocabulary)
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared.value) if shared.value else None)
        for frame in frames:
            counts, data = [], []
            for ids in words.texts(frame["text"]):
                counts.append(len(ids) // 4 + 1)
                data.append(packer.compress(_serialized(ids + closing)))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "bucket": frame["bucket"], "n": counts, "data": data})

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, number, start, size, held = 0, 0, 0, 0, []

        def closed() -> pd.DataFrame:
            ids, counts, data = zip(*held)
            upto = np.cumsum(counts)
            return pd.DataFrame(
                {
                    "bucket": [bucket], "block": [number], "dictionary": [name], "data": [b"".join(data)],
                    "n_ids": [int(upto[-1])], "doc_ids": [list(ids)], "starts": [(start + upto - counts).tolist()],
                    "lengths": [list(counts)], "ends": [np.cumsum([len(x) for x in data]).tolist()],
                }
            )

        for frame in frames:
            for doc_id, bucket, n, data in frame.itertuples(index=False, name=None):
                held.append((None if pd.isna(doc_id) else int(doc_id), n, data))
                size += len(data)
                if size >= BLOCK_BYTES:
                    yield closed()
                    number, start, size, held = number + 1, start + sum(x[1] for x in held), 0, []
        if held:
            yield closed()

    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    borders = sorted(set(keyed.approxQuantile("doc_id", [i / count for i in range(1, count)], 0.2 / count)))
    bucket = F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b <= F.col("doc_id"))) if borders else F.lit(0)
    compressed = keyed.withColumn("bucket", F.when(F.col("doc_id").isNull(), 0).otherwise(bucket)).mapInPandas(
        compress, "doc_id long, bucket int, n long, data binary"
    )
    ordered = compressed.repartitionById(len(borders) + 1, F.col("bucket")).sortWithinPartitions("doc_id", "n", "data")
    ordered.mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def _read(spark: SparkSession, path: str, columns: Callable, schema: str) -> DataFrame:
    """doc_id, start and what ``columns`` makes of the ids of some documents."""
    dictionaries = {r.hash: bytes(r.dictionary) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each written partition, so the running total is a small window.
    totals = blocks.groupBy("bucket").agg(F.sum("n_ids").alias("n"))
    before = totals.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before"))

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        openers = {name: _opener(data) for name, data in dictionaries.items()}
        for frame in frames:
            for row in frame.itertuples(index=False):
                ends, opener = [0, *row.ends], openers[row.dictionary]
                ids = [_ids(opener.decompress(row.data[a:b])).tobytes() for a, b in zip(ends, ends[1:])]
                yield pd.DataFrame(
                    {"doc_id": pd.array(row.doc_ids, "Int64"), "start": np.asarray(row.starts) + row.before, **columns(ids)}
                )

    return blocks.join(F.broadcast(before), "bucket").select(
        "before", "dictionary", "data", "doc_ids", "starts", "ends"
    ).mapInPandas(unpack, f"doc_id long, start long, {schema}")


def _opener(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def open_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in a store written by :func:`write_tokens`;
    ``start`` counts the ids of all documents before it. Each block is read with the
    dictionary whose hash it names."""
    return _read(spark, path, lambda ids: {"ids": ids}, "ids binary")


def document_ids(spark: SparkSession, path: str, doc_id: int) -> list[int]:
    """The ids of one document: the index names its block and place, and only that
    document is decompressed."""
    index = spark.read.parquet(f"{path}/blocks")
    at = F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int")
    part = F.expr("substring(data, coalesce(get(ends, at - 2), 0) + 1, ends[at - 1] - coalesce(get(ends, at - 2), 0))")
    row = index.withColumn("at", at).where("at > 0").select("dictionary", part.alias("part")).first()
    if row is None:
        raise KeyError(doc_id)
    dictionary = spark.read.parquet(f"{path}/dictionary").where(F.col("hash") == row.dictionary).first().dictionary
    return _ids(_opener(bytes(dictionary)).decompress(bytes(row.part))).tolist()


def stored_token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Writes a store under the session's shared folder, reads it back and gives per
    document: doc_id, start, n_tokens and the CRC-32 of its ids."""
    path = TableStore(docs.sparkSession).new_version_dir("llm/tokens")
    write_tokens(docs, vocabulary, path)

    def digests(ids: list[bytes]) -> dict[str, list]:
        return {"n_tokens": [len(x) // 4 for x in ids], "ids_crc32": [zlib.crc32(x) for x in ids]}

    return _read(docs.sparkSession, path, digests, "n_tokens long, ids_crc32 long")
