"""Many small numbers in few rows.

A row per word would cost a shuffle several times the text. Here a task sorts
what it has by the bucket it goes to and sends one compressed blob per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PACK = "bucket long, target long, n long, data binary"
PACK_SCHEMA = pa.schema([("bucket", pa.int64()), ("target", pa.int64()), ("n", pa.int64()), ("data", pa.binary())])


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges start..end - 1, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def pack_rows(bucket: np.ndarray, columns: list[tuple[np.ndarray, int]], forward: bool = False) -> pa.RecordBatch:
    """One row per bucket with its entries; each column keeps the given number of low bytes.

    With `forward`, the buckets are the targets that the entries reach in the
    end, and whoever gets the row hands it on.
    """
    order = np.argsort(bucket.astype(np.uint16) if len(bucket) and bucket.max() < 1 << 16 else bucket, kind="stable")
    bucket = bucket[order]
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else np.zeros(1, int)
    bytes_of = [np.ascontiguousarray(c[order]).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :n].T for c, n in columns]
    data = [pa.compress(b"".join(x[:, a:b].tobytes() for x in bytes_of), "zstd", asbytes=True) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    to = bucket[edges[:-1]].astype(np.int64)
    arrays = [to, to if forward else np.full(len(to), -1), np.diff(edges)]
    return pa.record_batch([*(pa.array(x, pa.int64()) for x in arrays), pa.array(data, pa.binary())], schema=PACK_SCHEMA)


def unpack_rows(rows: pa.Table, widths: list[int]) -> list[np.ndarray]:
    """The columns of all entries in some rows, as unsigned 64-bit numbers."""
    parts: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)] for _ in widths]
    for n, data in zip(rows.column("n").to_pylist(), rows.column("data"), strict=True):
        flat = np.frombuffer(pa.decompress(data.as_buffer(), n * sum(widths), "zstd"), np.uint8).reshape(-1, n)
        at = 0
        for part, width in zip(parts, widths, strict=True):
            out = np.zeros((n, 8), np.uint8)
            out[:, :width] = flat[at : at + width].T
            part.append(out.view("<u8").ravel())
            at += width
    return [np.concatenate(p) for p in parts]


def forwarded(rows: pa.Table) -> tuple[pa.Table, list[pa.RecordBatch]]:
    """The rows meant for this bucket, and those to hand on."""
    target = rows.column("target").to_numpy()
    return rows.filter(pa.array(target < 0)), rows.filter(pa.array(target >= 0)).select(PACK_SCHEMA.names).to_batches()


def pack_texts(ids: np.ndarray, texts: pa.Array, bucket_of: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per bucket with its documents, compressed: ids, lengths and bytes."""
    order = np.argsort(bucket_of, kind="stable")
    texts, ids, bucket_of = texts.take(pa.array(order)), ids[order], bucket_of[order]
    edges = np.flatnonzero(np.concatenate([[True], bucket_of[1:] != bucket_of[:-1], [True]]))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        sink = pa.BufferOutputStream()
        some = pa.record_batch([pa.array(ids[a:b]), texts[a:b]], names=["doc_id", "text"])
        with pa.ipc.new_stream(sink, some.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(some)
        row = [pa.array([x], pa.int64()) for x in (bucket_of[a], -1, b - a)]
        yield pa.record_batch([*row, pa.array([sink.getvalue().to_pybytes()], pa.binary())], schema=PACK_SCHEMA)


def unpack_texts(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Record batches of doc_id and text."""
    for data in rows.column("data"):
        yield from pa.ipc.open_stream(data.as_buffer())
