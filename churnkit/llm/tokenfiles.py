"""Token ids on disk: every document compressed on its own with one shared dictionary.

A token table is a folder with two Parquet tables, written and committed by Spark so that any
shared storage will do:

* ``blocks``: documents in ascending key order, up to ``BLOCK`` in a row.  ``frames`` holds one
  zstandard frame per document, ``offsets`` where each begins (and the end), ``keys`` and
  ``lengths`` the documents' keys and numbers of ids.  ``part`` and ``before`` say how many ids
  precede the block.  ``dictionary`` is the digest of the dictionary that the frames need.
* ``dictionary``: that dictionary, with its digest and the number of bytes per id.

Short documents are small on disk thanks to the dictionary, and one can be read without
unpacking its neighbours.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.storage import new_folder, read_corpus
from churnkit.llm.textbytes import slices
from churnkit.llm.tokens import default_tokenizer, encoder, tokenizer_json

BLOCK = 512
_TOKEN_SLICE = 8 << 20
_BLOCKS = (
    "part int, before long, dictionary string, keys array<long>, lengths array<int>, offsets array<int>, frames binary"
)


def _with_end(ids: np.ndarray, edges: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` after each text's ids."""
    out = np.insert(ids, edges[1:], end_id)
    return out, edges + np.arange(len(edges))


def train_dictionary(docs: DataFrame, definition: str, width: int, samples: int = 2000, size: int = 64 << 10) -> bytes:
    """A zstandard dictionary from the ids of about ``samples`` texts, chosen by a hash of the text.

    No sample is longer than 16 KB, so the driver gets a bounded amount.  Too few samples give an
    empty dictionary, which means plain frames.
    """
    total = docs.count()
    share = F.pmod(F.xxhash64("text", F.lit("dictionary")), F.lit(1 << 30)) / float(1 << 30)
    chosen = docs.where(share < samples / max(total, 1)).select("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column("text"), _TOKEN_SLICE):
                ids, edges = encoder(definition).encode(texts)
                raw = ids.astype(f"<u{width}")
                out = [raw[a:b][: (16 << 10) // width].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["ids"])

    found = sorted({bytes(r["ids"]) for r in chosen.mapInArrow(encode, "ids binary").collect()})[: 2 * samples]
    try:
        return zstandard.train_dictionary(size, found).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id") -> None:
    """Encode all texts of ``docs`` (a null counts as empty) and write them to the new folder ``path``.

    ``tokenizer`` is a tokenizer file; ``end_id`` follows the ids of every text.  Rows go in
    ascending order of ``key``, an integer; rows of equal key stay neighbours, null keys come first.
    """
    definition = tokenizer_json(tokenizer)
    spark = docs.sparkSession
    width = 2 if max(encoder(definition).size - 1, end_id) < 1 << 16 else 4
    rows = docs.select(F.col(key).cast("long").alias("key"), "text")
    content = train_dictionary(rows, definition, width)
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, width, bytearray(content))], "dictionary string, width int, content binary").coalesce(1).write.parquet(
        os.path.join(path, "dictionary")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(content) if content else None)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for found, texts in slices(batch.column("text"), _TOKEN_SLICE):
                ids, edges = _with_end(*encoder(definition).encode(texts), end_id)
                raw = ids.astype(f"<u{width}")
                for a in range(0, len(texts), BLOCK):
                    b = min(a + BLOCK, len(texts))
                    frames = [compressor.compress(raw[edges[i] : edges[i + 1]].tobytes()) for i in range(a, b)]
                    out = {
                        "part": part,
                        "before": before,
                        "dictionary": digest,
                        "keys": batch.column("key")[found.start + a : found.start + b].to_pylist(),
                        "lengths": np.diff(edges[a : b + 1]).tolist(),
                        "offsets": [0, *np.cumsum([len(f) for f in frames]).tolist()],
                        "frames": b"".join(frames),
                    }
                    before += int(edges[b] - edges[a])
                    yield pa.RecordBatch.from_pylist([out], _ARROW_BLOCKS)

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(pack, _BLOCKS).write.option("compression", "uncompressed").parquet(os.path.join(path, "blocks"))


_ARROW_BLOCKS = pa.schema(
    [
        ("part", pa.int32()),
        ("before", pa.int64()),
        ("dictionary", pa.string()),
        ("keys", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())),
        ("offsets", pa.list_(pa.int32())),
        ("frames", pa.binary()),
    ]
)


class TokenReader:
    """Unpacks single documents of a block."""

    def __init__(self, content: bytes, width: int):
        self._unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content) if content else None)
        self._kind = f"<u{width}"

    def ids(self, frames: memoryview, offsets: np.ndarray, i: int) -> np.ndarray:
        """Ids of the block's ``i``-th document."""
        return np.frombuffer(self._unpack.decompress(frames[offsets[i] : offsets[i + 1]]), self._kind).astype("<u4")


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True, only: int | None = None) -> DataFrame:
    """All documents of a token table: ``(key, start, n_tokens, ids_crc32)`` and, if wanted, ``ids``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is taken of the ids as
    little-endian unsigned 32-bit integers.  With ``only``, documents of that key alone are unpacked.
    Blocks that were written with another dictionary than the stored one are an error.
    """
    stored = spark.read.parquet(os.path.join(path, "dictionary")).first()
    content, width = bytes(stored["content"]), stored["width"]
    digest = hashlib.sha256(content).hexdigest()
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    # One total for each part, of which there are as many as tasks wrote the table.
    totals = blocks.groupBy("part").agg(F.max(F.col("before") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    first, so_far = {}, 0
    for r in sorted(totals.collect(), key=lambda r: r["part"]):
        first[r["part"]], so_far = so_far, so_far + r["n"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TokenReader(content, width)
        for batch in batches:
            for k in range(batch.num_rows):
                if batch.column("dictionary")[k].as_py() != digest:
                    raise ValueError("a block was written with another dictionary")
                keys, lengths, offsets, frames = (batch.column(c)[k] for c in ("keys", "lengths", "offsets", "frames"))
                n, edges = lengths.values.to_numpy(), offsets.values.to_numpy()
                start = first[batch.column("part")[k].as_py()] + batch.column("before")[k].as_py() + np.cumsum(n) - n
                chosen = np.arange(len(n)) if only is None else np.flatnonzero(pc.equal(keys.values, only).fill_null(False))
                ids = [reader.ids(memoryview(frames.as_buffer()), edges, i) for i in chosen]
                out = [keys.values.take(pa.array(chosen)), pa.array(start[chosen]), pa.array(np.array([len(x) for x in ids], np.int64))]
                out.append(pa.array([zlib.crc32(x) for x in ids], pa.int64()))
                if with_ids:
                    out.append(pa.array([x.astype(np.int64) for x in ids], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(out, ["key", "start", "n_tokens", "ids_crc32", "ids"][: len(out)])

    schema = "key long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    if only is not None:
        blocks = blocks.where(F.array_contains("keys", F.lit(only).cast("long")))
    return blocks.select("part", "before", "dictionary", "keys", "lengths", "offsets", "frames").mapInArrow(unpack, schema)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as a token table and describe each document from what was written."""
    path = new_folder(spark, "tokens")
    write_tokens(read_corpus(spark, tables_dir), path, tokenizer or default_tokenizer("word_bpe_49k.json"), end_id)
    return read_tokens(spark, path, with_ids=False).withColumnRenamed("key", "doc_id")
