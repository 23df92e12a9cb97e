"""Near-duplicate documents by weighted MinHash (BagMinHash) and exact overlap.

A document is the bag of its five-word shingles. Each shingle owns random points
in time, spread over its possible weights by a Poisson process; the points below
its actual weight count. Every register of the signature keeps the earliest
point that falls to it, so two documents agree in a register with the
probability of their weighted Jaccard similarity. The weight axis is cut into
intervals of doubling length, so a heavy shingle costs little more than a light
one, and points later than what a full signature can hold are never made.

Equal bands of registers put documents into groups. Within a group the bags
themselves are compared, so only true near duplicates are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.packs import ranges
from vitrine.llm.words import Texts, mix, text_slices, windows
from vitrine.session import checkpoint_dir

SHINGLE = 5
# 30 bands of 6 registers: documents 80% alike share no band once in 9,000 cases, documents 30% alike share one in 50.
BANDS, ROWS = 30, 6
# Most texts of a group compared by one task against as many others.
BLOCK_TEXTS = 1_000
_STEP, _OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_bags(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, shingle (48-bit hash) and count of all distinct shingles; shorter texts are one shingle."""
    words, found = texts.hashes()[0], []
    for size in range(1, SHINGLE + 1):
        hashes = windows(words, size)
        if size < SHINGLE:
            text = np.flatnonzero(texts.n_words == size)
            at = texts.word_offsets[text]
        else:
            text = texts.text_of_word()[: len(hashes)]
            at = np.flatnonzero(np.arange(len(hashes)) + size <= texts.word_offsets[text + 1])
            text = text[at]
        found.append(text.astype(np.uint64) << np.uint64(48) | hashes[at] >> np.uint64(16))
    both, counts = np.unique(np.concatenate(found), return_counts=True)
    return (both >> np.uint64(48)).astype(np.int64), both & np.uint64((1 << 48) - 1), counts


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Earliest point per text and register; texts without shingles keep infinity."""
    out = np.full((texts, registers), np.inf)
    total = np.bincount(text, weight, texts)
    # until then, a register stays empty once in twenty texts; those go on for twice as long
    until = registers * (np.log(registers) + 3) / np.maximum(total, 1)
    open_texts = total > 0
    while open_texts.any():
        chosen = open_texts[text]
        t, s, w = text[chosen], shingle[chosen], weight[chosen]
        low, length = 0, 1
        while len(t):
            seed, at = mix(s ^ mix(np.full(1, low + 1, np.uint64) * _OTHER)), np.zeros(len(t))
            own_text, own_weight = t, w
            while len(own_text):
                seed = seed + _STEP
                draw = mix(seed)
                at = at - np.log1p((draw >> np.uint64(11)) * -(2.0**-53)) / length
                alive = at <= until[own_text]
                seed, at, own_text, own_weight, draw = (x[alive] for x in (seed, at, own_text, own_weight, draw))
                draw = mix(draw ^ _OTHER)
                counts = low + (draw & np.uint64(0xFFFFFFFF)) * 2.0**-32 * length < own_weight
                register = ((draw >> np.uint64(32)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
                np.minimum.at(out.reshape(-1), own_text[counts] * registers + register[counts], at[counts])
            low, length = low + length, max(1, low + length)
            more = w > low
            t, s, w = t[more], s[more], w[more]
        open_texts &= np.isinf(out).any(axis=1)
        until = until * 2
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            signed = signatures(*shingle_bags(texts), texts.count, BANDS * ROWS).reshape(-1, BANDS, ROWS).view(np.uint64)
            keys = np.zeros(signed.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                keys = mix(keys * _STEP ^ signed[:, :, row])
            some = batch.slice(texts.first, texts.count)
            offsets = pa.array(np.concatenate([[0], np.cumsum((texts.n_words > 0) * BANDS)]), pa.int32())
            bands = pa.ListArray.from_arrays(offsets, pa.array(keys[texts.n_words > 0].ravel().view(np.int64)))
            yield pa.record_batch([some.column("doc_id"), some.column("copy"), bands], names=["doc_id", "copy", "bands"])


class _Bags:
    """Bags as sets: the second of two equal shingles in a text is an element of its own."""

    def __init__(self, column: pa.Array):
        elements, sizes = [], []
        for texts in text_slices(column):
            text, shingle, count = shingle_bags(texts)
            copy = ranges(np.zeros(len(count), np.int64), count)
            elements.append(mix(np.repeat(shingle, count) + copy.astype(np.uint64) * _STEP))
            sizes.append(np.bincount(text, count, texts.count).astype(np.int64))
        _, self.elements = np.unique(np.concatenate(elements), return_inverse=True)
        self.sizes = np.concatenate(sizes)
        self.ends = np.cumsum(self.sizes)

    def of(self, texts: np.ndarray) -> np.ndarray:
        return self.elements[ranges((self.ends - self.sizes)[texts], self.ends[texts])]

    def forest(self, members: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
        """Links that join all members connected by similarities of `least` or more.

        A text that is linked already is not compared again with others that
        are, so a group of copies takes about one comparison each.
        """
        marked = np.zeros(self.elements.max(initial=0) + 1, bool)
        left, reached = members, []
        while len(left):
            reached, left = [left[0]], left[1:]
            elements, starts = self.of(left), np.cumsum(self.sizes[left]) - self.sizes[left]
            while reached and len(left):
                x = reached.pop()
                marked[own := self.of(np.array([x]))] = True
                common = np.add.reduceat(marked[elements], starts, dtype=np.int64)
                marked[own] = False
                linked = common >= least * (self.sizes[x] + self.sizes[left] - common)
                if linked.any():
                    yield from ((x, y) for y in left[linked])
                    reached += left[linked].tolist()
                    left = left[~linked]
                    elements, starts = self.of(left), np.cumsum(self.sizes[left]) - self.sizes[left]


def near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The class of near duplicates that each document belongs to.

    Documents are linked when the bags of their five-word shingles have a
    weighted Jaccard similarity of at least `similarity`; a class holds all
    that links connect. Returns doc_id and class_id, the smallest doc_id of
    the class, one row per doc_id.

    Null and empty texts, and texts without words, are alike with nothing.
    Texts of fewer than five words are one shingle. Rows without a doc_id are
    left out; rows that share one are taken as one document. Other columns are
    ignored.
    """
    checkpoint_dir(documents.sparkSession)
    chosen = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = (
        chosen.select("doc_id", F.unhex(F.md5("text")).alias("copy"), "text")
        .mapInArrow(_sign, "doc_id long, copy binary, bands array<long>")
        .checkpoint()
    )
    with_words = signed.where(F.size("bands") > 0)
    # exact copies are one text from here on, named by its first document
    texts = with_words.groupBy("copy").agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("copy", "first.*").checkpoint()
    banded = texts.select("doc_id", F.explode("bands").alias("band"))
    firsts = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(banded.join(firsts, "band").where("doc_id <> first").select("doc_id", "first")).checkpoint()

    sizes = groups.groupBy("component").agg(F.count("*").alias("n")).withColumn("blocks", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int"))
    bundles = groups.count() // BLOCK_TEXTS + 1
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (
        groups.join(sizes, "component")
        .withColumn("own", own)
        # a large group is cut into blocks, and every pair of blocks meets once
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where((F.col("blocks") <= 2) & (F.col("other") == 0) | (F.col("blocks") > 2))
        .withColumn("part", F.when(F.col("blocks") <= 2, F.xxhash64("component")).otherwise(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))))
        .select(F.col("node").alias("doc_id"), "part", F.when(F.col("blocks") == 1, F.pmod("part", F.lit(bundles))).otherwise(F.col("part")).alias("bundle"))
    )

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("part", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        ids, part = rows.column("doc_id").to_numpy(), rows.column("part").to_numpy()
        bags = _Bags(rows.column("text").combine_chunks())
        edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
        found = [(ids[x], ids[y]) for a, b in zip(edges[:-1], edges[1:], strict=True) for x, y in bags.forest(np.arange(a, b), similarity)]
        return pa.table([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    links = chosen.join(placed, "doc_id").groupBy("bundle").applyInArrow(compare, "a long, b long")
    classes = connected_components(links)
    joined = texts.select("copy", F.col("doc_id").alias("node")).join(classes, "node", "left").select("copy", F.coalesce("component", "node").alias("class_id"))
    return (
        signed.select("doc_id", "copy", (F.size("bands") > 0).alias("words"))
        .join(joined, "copy", "left")
        .groupBy("doc_id")
        .agg(F.coalesce(F.min(F.when(F.col("words"), F.col("class_id"))), F.col("doc_id")).alias("class_id"))
    )


def drop_near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each class of near duplicates, with its own columns.

    The one with the smallest doc_id stays, and one row of those that share
    it. Rows without a doc_id can't be told apart and stay.
    """
    later = near_duplicates(documents, similarity).where("class_id <> doc_id").select("doc_id")
    named = documents.where("doc_id is not null").join(later, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(*documents.columns).union(documents.where("doc_id is null"))
