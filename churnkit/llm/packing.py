"""Packing documents into training sequences of equal length and balanced attention cost.

Attention makes a sequence cost its length plus the squares of the documents in it.  Documents
are cut at full sequences; what is left of each goes, longest first, to the cheapest open
sequence that has room.  As many sequences are open as the ids need, so that hardly any padding
is left; when nothing has room for a piece, it is cut to fill what there is.

Each task packs its own documents in groups of about ``GROUP`` documents or ``GROUP_IDS`` ids,
whichever is reached first, without a shuffle: every group leaves less than one sequence of padding.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.llm.storage import read_corpus
from churnkit.llm.textbytes import slices
from churnkit.llm.tokenfiles import _with_end
from churnkit.llm.tokens import default_tokenizer, encoder, tokenizer_json

GROUP = 4096
GROUP_IDS = 1 << 21
# Cost of an id by itself, and of each pair of ids of one document in a sequence.
LINEAR_COST = 1.0
QUADRATIC_COST = 1.0 / 512


def balanced(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of at most ``capacity`` ids into as few sequences as their sum needs.

    Returns ``(piece, start in piece, length, sequence, offset in sequence)``.
    """
    count = -(-sum(lengths) // capacity)
    used = [0] * count
    cheapest = [(0.0, s) for s in range(count)]
    out = []

    def put(piece: int, start: int, length: int, cost: float, s: int) -> None:
        out.append((piece, start, length, s, used[s]))
        used[s] += length
        if used[s] < capacity:
            heapq.heappush(cheapest, (cost + LINEAR_COST * length + QUADRATIC_COST * length * length, s))

    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length, full = lengths[piece], []
        while cheapest and used[cheapest[0][1]] + length > capacity:
            full.append(heapq.heappop(cheapest))
        if cheapest:
            put(piece, 0, length, *heapq.heappop(cheapest))
        else:  # no sequence has room for all of it
            start = 0
            while start < length:
                cost, s = full.pop(0)
                part = min(length - start, capacity - used[s])
                put(piece, start, part, cost, s)
                start += part
        for x in full:
            heapq.heappush(cheapest, x)
    return out


def packed(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 1024, key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document in a sequence.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's; the ids of a
    piece are checked by ``ids_crc32`` and returned as ``ids`` if wanted.  A null or empty text is
    just its ``end_id``.  Repeated rows are packed as often as they occur.
    """
    definition = tokenizer_json(tokenizer)
    rows = docs.select(F.col(key).alias("key"), "text")
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([rows.schema["key"]])
    for name in names:
        schema = schema.add(name, "long")
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40

        def group(keys: pa.Array, texts: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal sequence
            pieces = []
            for i, ids in enumerate(texts):
                for start in range(0, len(ids) - capacity + 1, capacity):
                    pieces.append((i, start, capacity, sequence, 0))
                    sequence += 1
            rest = [i for i, ids in enumerate(texts) if len(ids) % capacity]
            placed = balanced([len(texts[i]) % capacity for i in rest], capacity)
            for j, start, length, s, offset in placed:
                ids = texts[rest[j]]
                pieces.append((rest[j], len(ids) - len(ids) % capacity + start, length, sequence + s, offset))
            sequence += max((p[3] for p in placed), default=-1) + 1
            cut = [texts[i][start : start + length] for i, start, length, _, _ in pieces]
            table = np.array(pieces, np.int64).reshape(-1, 5)
            sizes = np.array([len(x) for x in texts], np.int64)
            out = [
                keys.take(pa.array(table[:, 0])),
                *(pa.array(x) for x in (table[:, 1], table[:, 2])),
                pa.array([zlib.crc32(x) for x in cut], pa.int64()),
                *(pa.array(x) for x in (sizes[table[:, 0]], table[:, 3], table[:, 4])),
            ]
            if with_ids:
                edges = np.concatenate(([0], np.cumsum(table[:, 2]))).astype(np.int32)
                out.append(pa.ListArray.from_arrays(edges, np.concatenate(cut).view(np.int32)))
            return pa.RecordBatch.from_arrays(out, names=schema.names)

        held_keys, held, n_ids = [], [], 0
        for batch in batches:
            for found, texts in slices(batch.column("text")):
                ids, edges = _with_end(*encoder(definition).encode(texts), end_id)
                # A copy, as a slice would keep the whole batch in memory.
                held_keys.append(batch.column("key").take(pa.array(range(found.start, found.stop))))
                held += [ids[a:b].astype("<u4") for a, b in zip(edges[:-1], edges[1:], strict=True)]
                n_ids += len(ids)
                if len(held) >= GROUP or n_ids >= GROUP_IDS:
                    yield group(pa.concat_arrays(held_keys), held)
                    held_keys, held, n_ids = [], [], 0
        if held:
            yield group(pa.concat_arrays(held_keys), held)

    return rows.mapInArrow(pack, schema).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 ids."""
    return packed(read_corpus(spark, tables_dir), tokenizer or default_tokenizer("byte_bpe_50k.json"))
