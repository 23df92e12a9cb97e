"""Phrases whose words stand together more often than apart.

Counts of all phrases are kept in two orders: by their first words (prefix
order) and by their last words (suffix order). Merging the phrases of one length
with those one word shorter, both sorted, gives each phrase the counts of its
left and right parts, and each shorter phrase the greatest count of a longer one
that extends it. No table of counts is ever held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.words import mix, text_slices
from vitrine.session import checkpoint_dir

# Bytes of words whose phrases are counted together, and rows of counts that are made and sent at a time.
COUNTED_BYTES, SENT_ROWS = 4 << 20, 20_000
# Texts whose languages are told apart at a time, as each language's texts are copied.
SORTED_TEXTS = 1_000
# Bits of the filter of frequent pairs that every task gets (16 MB), and parts of a language ranked apart at first.
FILTER_BITS, RANKED_PARTS = 1 << 27, 64
_COUNTS = "lang string, size int, phrase string, n long"

_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_IN_WORD = ~_ENDS
_IN_WORD[list(b" \t")] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _pieces_and_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The words of some texts, and for each the number of its piece, rising."""
    for some in text_slices(texts, _IN_WORD.__getitem__, _LOWER):
        piece = np.cumsum(_ENDS[some.data])[some.starts] + some.text_of_word()
        sizes = np.concatenate([[0], np.cumsum(some.ends - some.starts)]).astype(np.int32)
        letters = some.data[_IN_WORD[some.data]]
        yield piece, pa.StringArray.from_buffers(len(piece), pa.py_buffer(sizes), pa.py_buffer(letters))


def _word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word of a column without empty ones."""
    parts = [some.hashes()[0] for some in text_slices(words, lambda data: np.ones(len(data), bool))]
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit of the filter that belongs to a pair of hashed words."""
    return (mix(first * np.uint64(0x9E3779B97F4A7C15) + second) % np.uint64(FILTER_BITS)).astype(np.int64)


def _tables(lang: str, size: int, words: pa.Array, n: np.ndarray, *places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of phrases, given the places in `words` of their first words, second words and so on.

    Only SENT_ROWS phrases are text at a time.
    """
    for at in range(0, len(n), SENT_ROWS):
        some = n[at : at + SENT_ROWS]
        phrases = pc.binary_join_element_wise(*(words.take(pa.array(p[at : at + SENT_ROWS])) for p in places), " ")
        yield pa.record_batch([pa.repeat(lang, len(some)), pa.repeat(pa.scalar(size, pa.int32()), len(some)), phrases, pa.array(some)], names=["lang", "size", "phrase", "n"])


def _count(lang: str, parts: list[tuple[np.ndarray, pa.Array]], frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs, each distinct one once, and as size 0 of all words.

    With a filter of frequent pairs, counts of three words both of whose pairs pass it.
    """
    coded = pa.chunked_array([w for _, w in parts]).combine_chunks().dictionary_encode()
    ids, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    step = np.array([p[-1] + 1 if len(p) else 0 for p, _ in parts])
    piece = np.concatenate([p + before for (p, _), before in zip(parts, np.cumsum(step) - step, strict=True)])
    together = piece[1:] == piece[:-1]
    pairs = ids[:-1] * len(words) + ids[1:]
    if frequent is None:
        yield from _tables(lang, 0, pa.array([""]), np.array([len(ids)]), np.array([0]))
        yield from _tables(lang, 1, words, np.bincount(ids, minlength=len(words)), np.arange(len(words)))
        distinct, n = np.unique(pairs[together], return_counts=True)
        yield from _tables(lang, 2, words, n, *np.divmod(distinct, len(words)))
    else:
        hashes = _word_hashes(words)[ids]
        place = _places(hashes[:-1], hashes[1:])
        together &= (frequent[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        at = np.flatnonzero(together[1:] & together[:-1])
        distinct, pair = np.unique(pairs[at], return_inverse=True)
        triples, n = np.unique(pair * len(words) + ids[at + 2], return_counts=True)
        pair, last = np.divmod(triples, len(words))
        yield from _tables(lang, 3, words, n, *np.divmod(distinct[pair], len(words)), last)


def _counted(texts: DataFrame, frequent: Broadcast | None = None) -> DataFrame:
    """Counts over all texts; tasks add up what they can before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if frequent is None else np.frombuffer(frequent.value, np.uint8)
        held: dict[str, list] = {}
        sizes: dict[str, int] = {}
        for batch in (whole.slice(at, SORTED_TEXTS) for whole in batches for at in range(0, whole.num_rows, SORTED_TEXTS)):
            for lang in batch.column("lang").unique().to_pylist():
                for piece, words in _pieces_and_words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text")):
                    held.setdefault(lang, []).append((piece, words))
                    sizes[lang] = sizes.get(lang, 0) + words.nbytes
                    if sum(sizes.values()) > COUNTED_BYTES:
                        most = max(sizes, key=sizes.get)
                        del sizes[most]
                        yield from _count(most, held.pop(most), known)
        while held:
            yield from _count(*held.popitem(), known)

    return texts.mapInArrow(count, _COUNTS).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _pair_filter(pairs: DataFrame) -> bytes:
    """One bit for each pair, as a table of FILTER_BITS bits, whatever their number."""
    block = 1 << 16  # bytes

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for batch in batches:
            place = _places(*(_word_hashes(batch.column(c)) for c in ("head", "tail")))
            np.bitwise_or.at(bits, place >> 3, (1 << (place & 7)).astype(np.uint8))
        blocks = bits.reshape(-1, block)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch([pa.array(used), pa.array([blocks[i].tobytes() for i in used], pa.binary())], names=["block", "bits"])

    def unite(rows: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([np.frombuffer(x.as_buffer(), np.uint8) for x in rows.column("bits")])
        return pa.table({"block": rows.column("block")[:1], "bits": pa.array([bits.tobytes()], pa.binary())})

    schema = "block long, bits binary"
    out = np.zeros((FILTER_BITS // 8 // block, block), np.uint8)
    for row in pairs.select("head", "tail").mapInArrow(mark, schema).groupBy("block").applyInArrow(unite, schema).collect():
        out[row.block] = np.frombuffer(row.bits, np.uint8)
    return out.tobytes()


def phrase_counts(documents: DataFrame, least: int) -> DataFrame:
    """How often each phrase of up to three words occurs, if `least` times or more: lang, size, phrase, n, head, tail.

    Size 0 counts all words of a language. head lacks the phrase's last word, tail its
    first. Letters A to Z are lower-cased. Phrases do not reach over a text's end, a
    line's end or the marks . , ; : ! ?, and a null lang counts as "und".

    Three words are frequent only if both pairs in them are. Most are not, and a filter
    of frequent pairs keeps them out of the shuffle. It has a fixed size; pairs that
    share a bit by chance cost rows, never results.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.col("text").isNotNull())
    last, first = "substring_index(phrase, ' ', -1)", "substring_index(phrase, ' ', 1)"

    def frequent(counts: DataFrame) -> DataFrame:
        return (
            counts.where((F.col("n") >= least) | (F.col("size") == 0))
            .withColumn("head", F.expr(f"left(phrase, length(phrase) - length({last}) - 1)"))
            .withColumn("tail", F.expr(f"substr(phrase, length({first}) + 2)"))
            .checkpoint()
        )

    shorter = frequent(_counted(texts))
    known = documents.sparkSession.sparkContext.broadcast(_pair_filter(shorter.where("size = 2")))
    return shorter.union(frequent(_counted(texts, known)))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts of up to 15 digits."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    above, below = F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right
    # the remainder is exact; a quotient of decimals would be rounded
    return ((above - above % below) / below).cast("long")


def collocations(documents: DataFrame, least: int = 10, inside_percent: int = 50, most: int = 2000) -> DataFrame:
    """Each language's `most` best phrases of two or three words: lang, rank, phrase, a, l, r, n, score.

    a counts the phrase, l and r the parts of its weakest cut, n all words of the
    language; score is a million times a * a / (l * r), rounded down. Phrases that
    occur less than `least` times are no candidates, nor are those that a longer
    candidate holds in at least `inside_percent` of their places. Null and empty texts
    have no phrases; repeated rows count each time; other columns are not read.
    """
    counts = phrase_counts(documents, least)  # the parts of a phrase are at least as frequent

    def of_size(size: int) -> DataFrame:
        return counts.where(F.col("size") == size).withColumnRenamed("n", "a")

    words = of_size(1)
    pairs = (
        of_size(2)
        .join(words.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")).hint("merge"), ["lang", "head"])
        .join(words.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")).hint("merge"), ["lang", "tail"])
        .select("lang", "phrase", "a", "l", "r", _score(F.col("a"), F.col("l"), F.col("r")).alias("score"))
    )
    # a pair brings the counts of its own words along: the first word of the head, the last one of the tail
    heads = pairs.select("lang", F.col("phrase").alias("head"), F.col("l").alias("l1"), F.col("a").alias("l2"))
    tails = pairs.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r1"), F.col("r").alias("r2"))
    cuts = [F.struct(_score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    triples = (
        of_size(3)
        .join(heads.hint("merge"), ["lang", "head"])
        .join(tails.hint("merge"), ["lang", "tail"])
        .withColumn("cut", F.least(*cuts))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    longer = of_size(3).select("lang", "a", F.explode(F.array("head", "tail")).alias("phrase"))
    extended = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    apart = (
        pairs.join(extended.hint("merge"), ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longest") < inside_percent * F.col("a"), F.lit(True)))
        .drop("longest")
    )
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    # the best of each part of a language first, so that no task sorts all of one
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    some = apart.union(triples).withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    totals = of_size(0).select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
