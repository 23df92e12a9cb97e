"""Removal of passages that stand earlier in the corpus.

A passage is a window of `length` consecutive words. Each document is cut into
non-overlapping blocks of half that length, so every window holds a whole
block of its document. These blocks are the index, and all documents probe it
with every rolling window of a block's length. Around the hits, whole windows
are compared; the ones whose words start earlier elsewhere join up to the
maximal repeated passages, which are removed.

Only hashes of words travel, packed by bucket. A task sends a block or window
once however often its texts hold it, so a passage that stands in a third of
all documents meets in one place as a few rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.packs import PACK, forwarded, pack_rows, pack_texts, ranges, unpack_rows, unpack_texts
from vitrine.llm.words import Texts, mix, text_slices, windows

# Bytes of text behind one bucket of hashes or documents.
BUCKET_BYTES = 10 << 20
# A document without a number comes after all others.
_NO_ID = np.iinfo(np.int64).max
_PLACE = [8, 4]  # bytes of a document's number and of a position in it


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def _home(ids: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each document."""
    return (mix(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _places(ids: np.ndarray, positions: np.ndarray) -> list[tuple[np.ndarray, int]]:
    return [(ids, _PLACE[0]), (positions, _PLACE[1])]


def _word_indexes(texts: Texts, ids: np.ndarray, of: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Where the places (document, position), sorted by document, lie among the words of a slice."""
    low, high = np.searchsorted(of, ids, "left"), np.searchsorted(of, ids, "right")
    at = positions[ranges(low, high)] + np.repeat(texts.word_offsets[:-1], high - low)
    return at[at < np.repeat(texts.word_offsets[1:], high - low)]


def _runs(values: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal values."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def remove_repeats(documents: DataFrame, length: int = 20) -> DataFrame:
    """The documents without the words of passages that start earlier in the corpus.

    A word goes if a window of `length` consecutive words of its document
    covers it and the same words also start earlier: in a document with a
    smaller doc_id, or further ahead in the same one. Windows are judged on
    the input. Returns doc_id, n_words, n_removed and text (the kept words,
    joined by one blank), one row per input row.

    Null text counts as empty. Documents without a doc_id come after all
    others and count as one. Rows that repeat a doc_id must hold the same
    text; they are treated alike, not as repeats of each other. Other columns
    are ignored.
    """
    block = length // 2
    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rolling windows of a block's length, one bit of each saying whether it is a block of the index."""
        for batch in batches:
            ids = _ids(batch.column("doc_id"))
            for texts in text_slices(batch.column("text")):
                found = windows(texts.hashes()[0], block)
                position, text = texts.position_in_text()[: len(found)], texts.text_of_word()[: len(found)]
                at = np.flatnonzero(position + block <= texts.n_words[text])
                at = at[np.argsort(found[at])]
                starts = _runs(found[at])
                if not len(starts):
                    continue
                indexed = np.logical_or.reduceat(position[at] % block == 0, starts)
                sent, again = at[starts], at[np.repeat(np.diff(np.append(starts, len(at))) > 1, np.diff(np.append(starts, len(at))))]
                order = np.argsort(sent)
                sent, indexed = sent[order], indexed[order]
                key = (found[sent] & np.uint64(0xFFFFFFFE)) | indexed
                where = ids[texts.first + text]
                bucket = ((found[sent] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                yield pack_rows(bucket, [(key, 4), *_places(where[sent], position[sent])])
                again.sort()
                yield pack_rows(_home(where[again], buckets), _places(where[again], position[again]), forward=True)

    def hits(rows: pa.Table) -> pa.Table:
        """Windows that equal a block of the index, by home of their document."""
        rows, out = forwarded(rows)
        key, ids, positions = unpack_rows(rows, [4, *_PLACE])
        order = np.argsort(key)
        starts = _runs(key[order] >> np.uint64(1))
        if len(starts):
            counts = np.diff(np.append(starts, len(order)))
            hit = (counts > 1) & np.logical_or.reduceat((key[order] & np.uint64(1)).astype(bool), starts)
            at = np.sort(order[np.repeat(hit, counts)])
            out.append(pack_rows(_home(ids[at], buckets), _places(ids[at], positions[at]), forward=True))
        return pa.Table.from_batches(out, out[0].schema) if out else rows.select(["bucket", "target", "n", "data"]).slice(0, 0)

    def compare(texts: pa.Table, rows: pa.Table) -> pa.Table:
        """Whole windows around the hits; all but the first of equal ones in this bucket are repeats."""
        of, positions = (x.astype(np.int64) for x in unpack_rows(rows, _PLACE))
        order = np.argsort(of, kind="stable")
        of, positions = of[order], positions[order]
        parts = []
        for batch in unpack_texts(texts):
            ids = batch.column("doc_id").to_numpy()
            for some in text_slices(batch.column("text")):
                hit = np.zeros(len(some.starts) + length, np.int32)
                hit[_word_indexes(some, ids[some.first : some.first + some.count], of, positions)] = 1
                seen = np.concatenate([[0], np.cumsum(hit)])
                whole = windows(some.hashes()[0], length)
                start, text = np.arange(len(whole)), some.text_of_word()[: len(whole)]
                start = start[(start + length <= some.word_offsets[text + 1]) & (seen[start + length - block + 1] > seen[start])]
                parts.append((whole[start], ids[some.first + text[start]], some.position_in_text()[start]))
        if not parts:
            return rows.select(["bucket", "target", "n", "data"]).slice(0, 0)
        key, ids, positions = (np.concatenate([p[i] for p in parts]) for i in range(3))
        first, again = _earliest(key, ids, positions)
        bucket = ((key[first] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        out = [pack_rows(bucket, [(key[first], 8), *_places(ids[first], positions[first])])]
        out.append(pack_rows(_home(ids[again], buckets), _places(ids[again], positions[again]), forward=True))
        return pa.Table.from_batches(out)

    def repeats(rows: pa.Table) -> pa.Table:
        """Windows that start earlier elsewhere, by home of their document."""
        rows, out = forwarded(rows)
        key, ids, positions = unpack_rows(rows, [8, *_PLACE])
        _, again = _earliest(key, ids.astype(np.int64), positions.astype(np.int64))
        out.append(pack_rows(_home(ids[again], buckets), _places(ids[again], positions[again]), forward=True))
        return pa.Table.from_batches(out)

    def cut(texts: pa.Table, rows: pa.Table) -> pa.Table:
        of, positions = (x.astype(np.int64) for x in unpack_rows(rows, _PLACE))
        order = np.argsort(of, kind="stable")
        of, positions = of[order], positions[order]
        out = []
        for batch in unpack_texts(texts):
            ids = batch.column("doc_id").to_numpy()
            for some in text_slices(batch.column("text")):
                own = ids[some.first : some.first + some.count]
                edge = np.zeros(len(some.starts) + length + 1, np.int64)
                start = np.unique(_word_indexes(some, own, of, positions))
                np.add.at(edge, start, 1)
                np.add.at(edge, start + length, -1)
                kept = np.cumsum(edge)[: len(some.starts)] == 0
                bounds = some.word_offsets.tolist()
                removed = some.n_words - np.diff(np.concatenate([[0], np.cumsum(kept)])[some.word_offsets])
                words = [t.as_py().encode().split() for t in batch.column("text")[some.first : some.first + some.count]]
                text = [b" ".join(compress(w, kept[a:b]) if r else w) for w, a, b, r in zip(words, bounds, bounds[1:], removed, strict=False)]
                columns = [pa.array(own, mask=own == _NO_ID), pa.array(some.n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(text, pa.binary()).cast(pa.string())]
                out.append(pa.record_batch(columns, names=["doc_id", "n_words", "n_removed", "text"]))
        return pa.Table.from_batches(out, _KEPT)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = _ids(batch.column("doc_id"))
                yield from pack_texts(ids, batch.column("text"), _home(ids, buckets))

    texts = chosen.mapInArrow(bundle, PACK).groupBy("bucket")
    hit = chosen.mapInArrow(probe, PACK).groupBy("bucket").applyInArrow(hits, PACK)
    candidates = texts.cogroup(hit.groupBy("target")).applyInArrow(compare, PACK)
    repeated = candidates.groupBy("bucket").applyInArrow(repeats, PACK)
    return texts.cogroup(repeated.groupBy("target")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _earliest(key: np.ndarray, ids: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the earliest place of each key, and of all places later than it."""
    order = np.lexsort((positions, ids, key))
    starts = _runs(key[order])
    first = np.repeat(order[starts], np.diff(np.append(starts, len(order))))
    later = (ids[order] != ids[first]) | (positions[order] != positions[first])
    return order[starts], np.sort(order[later])
