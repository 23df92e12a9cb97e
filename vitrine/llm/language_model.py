"""Scores of texts under a word-pair model held in Bloom filters.

Words and word pairs are counted over all training documents. A pair goes into
a filter once for each power of two that its count reaches (a log-frequency
Bloom filter), so asking for one power after the other tells its count within a
factor of two. A pair's probability is mixed with the add-one probability of
the word alone; the share of the pairs is the one that suits texts best whose
own pairs are left out of the counts.

Every pair is stored. Frequent words and pairs, those with a fixed share of the
corpus, travel with the tasks; their number is bounded however large the corpus
is. All others are dealt by hash into slices, whose number grows with the
corpus, and each slice is asked only for what falls to it. The word model is
exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.packs import PACK, PACK_SCHEMA, pack_rows, unpack_rows
from vitrine.llm.words import Texts, mix, text_slices
from vitrine.session import checkpoint_dir

# Bytes of text for which one count is enough to be frequent; so frequent words and pairs are fewer than half of it.
SHARE_BYTES = 10_000_000
BUCKET_BYTES = 10 << 20
FILTER_BITS, PROBES = 12, 4
# One training text in so many, by hash, is left out of the counts on which the share of the pair model is chosen, and the shares tried.
LEFT_OUT, SHARES = 20, (0.0, 0.02, 0.05, 0.1, 0.2, 0.3, 0.45, 0.6, 0.75, 0.9)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_END = np.uint64(0x1B873593CC9E2D51)
# What packed rows hold.
_WORD, _FREQUENT_WORD, _PAIR, _FREQUENT_PAIR, _ASKED, _COUNT, _LEFT_OUT, _PAIR_OF_FREQUENT, _SUMS = range(9)
_LOW, _RARE = np.uint64((1 << 32) - 1), np.uint64(1 << 39)
# Steps per power of two in which the product of two frequent words' counts is sent.
STEPS = 256
# Neighbouring texts whose sums are put together in one task, as a power of two.
TEXTS_TOGETHER = 14
# Tokens counted at a time.
PIECE_TOKENS = 1 << 20


def _slices(column: pa.Array) -> Iterator[Texts]:
    return text_slices(column, change=_LOWER)


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word and word before of each token; every text ends with an end token, which also comes before its first word."""
    edges = texts.word_offsets[1:]
    words = np.insert(texts.hashes()[0], edges, _END)
    return np.insert(texts.text_of_word(), edges, np.arange(texts.count)), words, np.concatenate([[_END], words[:-1]])


def _pairs(before: np.ndarray, words: np.ndarray, slices: int) -> np.ndarray:
    """Names of word pairs: 32 bits of hash, which tell the pairs of a slice apart, under the number of the slice."""
    hashes = mix(before * np.uint64(0x9E3779B97F4A7C15) + words)
    return (hashes >> np.uint64(32)) % np.uint64(slices) << np.uint64(32) | hashes & _LOW


def _slice_of(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> np.uint64(32)).astype(np.int64)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes % np.uint64(buckets)).astype(np.int64)


def _rows(kind: int, bucket: np.ndarray, columns: list[tuple[np.ndarray, int]]) -> pa.RecordBatch:
    rows = pack_rows(bucket, columns)
    return rows.set_column(1, "target", pa.array(np.full(rows.num_rows, kind)))


def _of(rows: pa.Table, kind: int, widths: list[int]) -> list[np.ndarray]:
    """The entries of one kind."""
    return unpack_rows(rows.filter(pa.array(rows.column("target").to_numpy() == kind)), widths)


def _look_up(keys: np.ndarray, known: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The values of each key, as whole numbers; 0 for keys that are not known."""
    if not len(known):
        return [np.zeros(len(keys), np.int64) for _ in values]
    order = np.argsort(known)
    known = known[order]
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return [np.where(known[at] == keys, v[order][at], 0).astype(np.int64) for v in values]


def _add_up(hashes: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """Distinct hashes and the sums of their counts."""
    distinct, place = np.unique(hashes, return_inverse=True)
    return [distinct, *(np.bincount(place, c.astype(np.float64), len(distinct)).astype(np.int64) for c in counts)]


def _ratio(pair: np.ndarray, first: np.ndarray, second: np.ndarray, total: int) -> np.ndarray:
    """How much likelier the pair model makes a word than the word model, from the counts of the pair and its words."""
    least = np.minimum(pair, np.minimum(first, second))
    return least / np.maximum(first, 1) * total / (second + 1)


def _resolve(codes: np.ndarray, rare: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts of words from their codes (see Model.codes) and the counts of rare words."""
    return np.where(codes >= _RARE, _look_up(codes, rare, counts)[0], codes.astype(np.int64))


class PairFilter:
    """How often word pairs were counted, as the number of powers of two (times `floor`) reached."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, floor: int):
        self.floor = floor
        powers = np.log2(counts / floor).astype(np.int64) + 1
        self.size = max(64, int(powers.sum()) * FILTER_BITS)
        bits = np.zeros(self.size, bool)
        for power in range(1, int(powers.max(initial=0)) + 1):
            for at in self._places(pairs[powers >= power], power):
                bits[at] = True
        self.bits = np.packbits(bits, bitorder="little")

    def _places(self, pairs: np.ndarray, power: int) -> Iterator[np.ndarray]:
        seed = mix(pairs + np.uint64(power << 48))
        step = mix(seed) | np.uint64(1)
        for probe in range(PROBES):
            yield ((seed + step * np.uint64(probe)) % np.uint64(self.size)).astype(np.int64)

    def powers(self, pairs: np.ndarray) -> np.ndarray:
        """Powers reached by each pair; each is probed until the first that is missing."""
        out, asked, power = np.zeros(len(pairs), np.int64), np.arange(len(pairs)), 0
        while len(asked):
            power += 1
            for at in self._places(pairs[asked], power):
                asked_bits = (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1
                out[asked] += asked_bits
            stays = out[asked] == power * PROBES
            out[asked[~stays]] = (power - 1) * PROBES
            asked = asked[stays]
        return out // PROBES


    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """About how often each pair was counted: the middle of the counts that reach the same powers; 0 for pairs not stored."""
        powers = self.powers(pairs)
        low = self.floor * 2.0 ** (powers - 1)
        return np.where(powers > 0, np.sqrt(low * (2 * low - 1)), 0)


class Model:
    """Frequent words with exact counts, and the filter of frequent word pairs."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, left_out: np.ndarray, total: int):
        order = np.argsort(words)
        self.words, self.counts, self.left_out = words[order], counts[order].astype(np.int64), left_out[order].astype(np.int64)
        self.total, self.pairs, self.share = total, None, 0.0

    def count(self, words: np.ndarray, left_out: bool = False) -> np.ndarray:
        """Counts of frequent words, or what texts left out add to them; 0 for others."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, (self.left_out if left_out else self.counts)[at], 0)

    def codes(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The counts of frequent words; for rare words, where `counts` is 0, 32 bits of the hash under a high bit."""
        return np.where(counts > 0, counts.astype(np.uint64), words & _LOW | _RARE)

    def gain(self, ratios: np.ndarray, share: float | None = None) -> np.ndarray:
        """What the pair model adds to the log10 probability of each token."""
        share = self.share if share is None else share
        return np.log10(1 - share + share * ratios)


def score_texts(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Log10 probability of each text under models of the documents where `learn_from` holds.

    Tokens are the words, A-Z in lower case, and one end per text. Returns
    doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (each word alone, add-one smoothed) and score (with word
    pairs), one row per input row.

    Null text counts as empty and has the end alone. Rows that repeat a doc_id
    are scored, and learnt from, one by one; a null in `learn_from` counts as
    false. Without training documents every token is equally unknown. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce("text", F.lit("")).alias("text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, floor = size // BUCKET_BYTES + 1, size // SHARE_BYTES + 1
    training = documents.where(F.coalesce(learn_from, F.lit(False))).select(text)
    training = training.withColumn("left_out", F.pmod(F.xxhash64("text"), F.lit(LEFT_OUT)) == 0)

    def tokens_of(batch: pa.RecordBatch) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
        """Words and words before, some texts at a time, and whether these texts are left out at first."""
        for left_out in (False, True):
            found, n = [], 0
            for texts in _slices(batch.filter(pc.equal(batch.column("left_out"), left_out)).column("text")):
                found.append(_tokens(texts)[1:])
                n += len(found[-1][0])
                if n >= PIECE_TOKENS:
                    yield left_out, *map(np.concatenate, zip(*found, strict=True))
                    found, n = [], 0
            if found:
                yield left_out, *map(np.concatenate, zip(*found, strict=True))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_out, words, _ in tokens_of(batch):
                distinct, counts = np.unique(words, return_counts=True)
                yield _rows(_WORD, _bucket(distinct, buckets), [(distinct, 8), (counts, 5), (counts * left_out, 5)])

    def add_up_words(rows: pa.Table) -> pa.Table:
        """Counts over all tasks: every word, and again the frequent ones."""
        bucket, out = rows.column("bucket")[0].as_py(), []
        words, counts, left_out = _add_up(*_of(rows, _WORD, [8, 5, 5]))
        for kind, chosen, width in ((_WORD, counts >= 0, 6), (_FREQUENT_WORD, counts >= floor, 8)):  # 48 bits tell a bucket's words apart
            packed = _rows(kind, np.full(chosen.sum(), bucket), [(words[chosen], width), (counts[chosen], 5), (left_out[chosen], 5)])
            for name, n in (("tokens", counts.sum()), ("first_tokens", (counts - left_out).sum()), ("first_words", (counts > left_out).sum())):
                packed = packed.append_column(name, pa.array(np.full(packed.num_rows, n)))
            out.append(packed)
        return pa.Table.from_batches(out)

    sums = ("tokens", "n", "first_tokens", "first_words")
    word_rows = f"{PACK}, tokens long, first_tokens long, first_words long"
    counted = training.mapInArrow(count_words, PACK).groupBy("bucket").applyInArrow(add_up_words, word_rows).checkpoint()
    tokens, distinct, first_tokens, first_words = (x or 0 for x in counted.where(F.col("target") == _WORD).agg(*map(F.sum, sums)).first())
    words = counted.where(F.col("target") == _WORD).select(*PACK_SCHEMA.names)
    total, first_total = tokens + distinct + 1, first_tokens + first_words + 1

    def collect(rows: DataFrame, kind: int, widths: list[int]) -> list[np.ndarray]:
        return unpack_rows(rows.where(F.col("target") == kind).select(*PACK_SCHEMA.names).toArrow(), widths)

    model = Model(*collect(counted, _FREQUENT_WORD, [8, 5, 5]), total)
    frequent = spark.sparkContext.broadcast(model)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs for their slices, and which slices need the count of a rare word."""
        model = frequent.value
        for batch in batches:
            for left_out, words, before in tokens_of(batch):
                pairs, at, counts = np.unique(_pairs(before, words, buckets), return_index=True, return_counts=True)
                to, both = _slice_of(pairs), (before[at], words[at])
                yield _rows(_PAIR, to, [(pairs, 4), (counts, 5), (counts * left_out, 5)])
                known = [model.count(x) for x in both]
                rare = np.concatenate([x[k == 0] for x, k in zip(both, known, strict=True)])
                yield _rows(_ASKED, _bucket(rare, buckets), [(rare, 6), (np.concatenate([to[k == 0] for k in known]), 4)])
                if left_out:
                    codes = [model.codes(x, k) - model.count(x, left_out=True).astype(np.uint64) for x, k in zip(both, known, strict=True)]
                    yield _rows(_LEFT_OUT, to, [(pairs, 4), (codes[0], 5), (codes[1], 5), (counts, 5)])

    def add_up_pairs(rows: pa.Table, words: pa.Table) -> pa.Table:
        """Counts over all tasks: rare and frequent pairs, and the counts of rare words for the slices that need them."""
        if not rows.num_rows:
            return rows
        here = lambda x: np.full(len(x), rows.column("bucket")[0].as_py())
        pairs, counts, left_out = _add_up(*_of(rows, _PAIR, [4, 5, 5]))
        out = []
        names = pairs | np.uint64(rows.column("bucket")[0].as_py() << 32)
        for kind, chosen, width in ((_PAIR, counts < floor, 4), (_FREQUENT_PAIR, counts >= floor, 8)):
            out.append(_rows(kind, here(pairs[chosen]), [(names[chosen], width), (counts[chosen], 5)]))
        asked, to = _of(rows, _ASKED, [6, 4])
        order = np.lexsort((asked, to))
        asked, to = asked[order], to[order]
        new = np.ones(len(asked), bool)
        new[1:] = (asked[1:] != asked[:-1]) | (to[1:] != to[:-1])
        asked, to = asked[new], to[new]
        found = _look_up(asked, *unpack_rows(words, [6, 5, 5]))
        out.append(_rows(_COUNT, to.astype(np.int64), [(asked & _LOW | _RARE, 5), (found[0], 5), (found[1], 5)]))
        tried, first, second, times = _of(rows, _LEFT_OUT, [4, 5, 5, 5])
        out.append(_rows(_LEFT_OUT, here(tried), [(_look_up(tried, pairs, counts - left_out)[0], 5), (first, 5), (second, 5), (times, 5)]))
        return pa.Table.from_batches(out)

    def try_shares(rows: pa.Table) -> pa.Table:
        """Log10 probability that each share adds to the texts left out, under the counts of the others."""
        rare, counts, left_out = _of(rows, _COUNT, [5, 5, 5])
        counts = counts - left_out
        pair, first, second, times = _of(rows, _LEFT_OUT, [5, 5, 5, 5])
        ratios = _ratio(pair.astype(np.int64), _resolve(first, rare, counts), _resolve(second, rare, counts), first_total)
        return pa.table({"share": SHARES, "gain": [float((model.gain(ratios, s) * times).sum()) for s in SHARES]})

    by_bucket = words.groupBy("bucket")
    paired = training.mapInArrow(count_pairs, PACK).groupBy("bucket").cogroup(by_bucket).applyInArrow(add_up_pairs, PACK).checkpoint()
    tried = paired.where(F.col("target").isin(_COUNT, _LEFT_OUT)).groupBy("bucket").applyInArrow(try_shares, "share double, gain double")
    gains = dict(tried.groupBy("share").agg(F.sum("gain")).collect())
    model.share = max(SHARES, key=lambda s: gains.get(s, 0))
    model.pairs = PairFilter(*collect(paired, _FREQUENT_PAIR, [8, 5]), floor)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What frequent words and pairs add to each text, and the rare ones, by bucket."""
        model = shared.value
        for batch in batches:
            for texts in _slices(batch.column("text")):
                text, words, before = _tokens(texts)
                counts, first = model.count(words), model.count(before)
                known, pairs = counts > 0, _pairs(before, words, buckets)
                often = np.zeros(len(words))
                both = np.flatnonzero(known & (first > 0))  # a frequent pair has frequent words
                often[both] = model.pairs.counts(pairs[both])
                gain = np.where(often > 0, model.gain(_ratio(often, first, counts, model.total)), 0)
                base = np.where(known, np.log10((counts + 1) / model.total), 0)
                some = batch.slice(texts.first, texts.count)
                row = some.column("row").to_numpy()
                sums = [np.bincount(text, x, texts.count) for x in (known, base, gain)]
                nothing = [pa.array(np.full(texts.count, -1)), pa.array(np.zeros(texts.count, np.int64)), pa.nulls(texts.count, pa.binary())]
                own = [some.column("row"), some.column("doc_id"), pa.array(texts.n_words + 1), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])]
                yield pa.record_batch([pa.array(row % buckets), *nothing, *own], schema=_PARTS)
                ask = (often == 0) & ~(known & (first > 0))
                codes = [(model.codes(x[ask], c[ask]), 5) for x, c in ((before, first), (words, counts))]
                plain = both[often[both] == 0]  # a rare pair of frequent words needs only the product of their counts
                product = np.rint(STEPS * np.log2(first[plain] * (counts[plain] + 1.0))).astype(np.uint64)
                for rare in (
                    _rows(_WORD, _bucket(words[~known], buckets), [(words[~known], 6), (row[text[~known]], 8)]),
                    _rows(_PAIR, _slice_of(pairs[ask]), [(pairs[ask], 4), *codes, (row[text[ask]], 8)]),
                    _rows(_PAIR_OF_FREQUENT, _slice_of(pairs[plain]), [(pairs[plain], 4), (product, 2), (row[text[plain]], 8)]),
                ):
                    yield pa.record_batch([*rare.columns, *(pa.nulls(rare.num_rows, f.type) for f in list(_PARTS)[4:])], schema=_PARTS)

    share = model.share

    def look_up(parts: pa.Table, stored: pa.Table) -> pa.Table:
        """What the rare words and pairs of this bucket add to each text."""
        is_text = pc.is_valid(parts.column("row"))
        asked = parts.filter(pc.invert(is_text)).select(PACK_SCHEMA.names)
        words, word_row = _of(asked, _WORD, [6, 8])
        count = _look_up(words, *_of(stored, _WORD, [6, 5, 5])[:2])[0]
        pairs, first, second, pair_row = _of(asked, _PAIR, [4, 5, 5, 8])
        rare, counts, _ = _of(stored, _COUNT, [5, 5, 5])
        plain, product, plain_row = _of(asked, _PAIR_OF_FREQUENT, [4, 2, 8])
        held = PairFilter(*_of(stored, _PAIR, [4, 5]), 1)
        ratios = _ratio(held.counts(pairs), _resolve(first, rare, counts), _resolve(second, rare, counts), total)
        ratios = np.concatenate([ratios, held.counts(plain) * total / 2.0 ** (product / STEPS)])
        gain = np.log10(1 - share + share * ratios)
        rows, place = np.unique(np.concatenate([word_row, pair_row, plain_row]).astype(np.int64), return_inverse=True)
        of_word, of_pair = place[: len(words)], place[len(words) :]
        sums = [np.bincount(of_word, x, len(rows)) for x in (count > 0, np.log10((count + 1) / total))]
        packed = _rows(_SUMS, rows >> TEXTS_TOGETHER, [(rows, 8), *((x.astype(np.float64).view(np.uint64), 8) for x in (*sums, np.bincount(of_pair, gain, len(rows))))])
        added = pa.record_batch([*packed.columns, *(pa.nulls(packed.num_rows, f.type) for f in list(_PARTS)[4:])], schema=_PARTS)
        own = parts.filter(is_text).select(_PARTS.names).cast(_PARTS)
        own = own.set_column(0, "bucket", pa.array(own.column("row").to_numpy() >> TEXTS_TOGETHER))
        return pa.concat_tables([own, pa.Table.from_batches([added])])

    def add_up_texts(parts: pa.Table) -> pa.Table:
        """Neighbouring texts with what all buckets add to them."""
        is_text = pc.is_valid(parts.column("row"))
        own, added = parts.filter(is_text).sort_by("row"), parts.filter(pc.invert(is_text)).select(PACK_SCHEMA.names)
        rows = own.column("row").to_numpy()
        sums = [own.column(c).to_numpy().astype(np.float64) for c in ("n_known", "base_score", "gain")]
        for i in range(added.num_rows):  # one bucket's sums at a time; each has a text once
            row, *more = unpack_rows(added.slice(i, 1), [8] * 4)
            at = np.searchsorted(rows, row.astype(np.int64))
            for total_of, x in zip(sums, more, strict=True):
                total_of[at] += x.view(np.float64)
        return pa.table([own.column("doc_id"), own.column("n_tokens"), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])],
                        names=["doc_id", "n_tokens", "n_known", "base_score", "gain"])

    columns = "row long, doc_id long, n_tokens long, n_known long, base_score double, gain double"
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text)
    parts = numbered.mapInArrow(score, f"{PACK}, {columns}").groupBy("bucket")
    stored = words.union(paired.where(F.col("target").isin(_PAIR, _COUNT))).groupBy("bucket")
    looked_up = parts.cogroup(stored).applyInArrow(look_up, f"{PACK}, {columns}")
    sums = looked_up.groupBy("bucket").applyInArrow(add_up_texts, columns.removeprefix("row long, "))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", (F.col("base_score") + F.col("gain")).alias("score"))


_PARTS = pa.schema(
    [*PACK_SCHEMA, *((n, pa.int64()) for n in ("row", "doc_id", "n_tokens", "n_known")), ("base_score", pa.float64()), ("gain", pa.float64())]
)
