"""Benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed
placeholders, other words are lower-cased, punctuation goes. Equal template
windows of a document and a benchmark item are found by hash. A window counts
only if its placeholders agree: wherever the item repeats a value, the document
repeats one too.

A capital at the start of a sentence may or may not mark a name, so such words
are tried both ways. Windows of plain words are compared as well: they find
word-for-word copies of items that are short or consist mostly of numbers, whose
templates say too little.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import Texts, text_slices, windows

# Words in a template window. A shorter item is matched as a whole.
WINDOW = 10
# Benchmark windows held by a task at a time.
BLOCK_WINDOWS = 200_000
# Units of measure that become one placeholder.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons cup cups "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degrees mph kmh"
).split()

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?:;\n\r")] = True
_NUMBER, _NAME, _UNIT = (np.uint64(n) for n in (1, 2, 3))


def _inside(data: np.ndarray) -> np.ndarray:
    """Letters and digits, and points and commas between digits."""
    digit = _DIGIT[data]
    inside = digit | _LETTER[data]
    inside[1:-1] |= ((data[1:-1] == ord(".")) | (data[1:-1] == ord(","))) & digit[:-2] & digit[2:]
    return inside


def _unit_hashes() -> np.ndarray:
    part = next(text_slices(pa.array([" ".join(UNITS)]), _inside))
    return np.sort(part.hashes()[0])


_UNIT_HASHES = _unit_hashes()


class Words:
    """Some words of texts: `words` (hashes, placeholders as small numbers), the `values` they stand for, and where each stands."""

    def __init__(self, words: np.ndarray, values: np.ndarray, text: np.ndarray, slots: np.ndarray, keep: np.ndarray):
        self.words, self.values, self.text, self.slots = words[keep], values[keep], text[keep], slots[keep]
        self.at = np.flatnonzero(keep)


def readings(texts: Texts) -> Iterator[Words]:
    """The plain words of some texts, then their templates.

    Capitalised words that start a sentence are taken as names or not, in all
    four ways for two such words in a row.
    """
    first = texts.data[texts.starts] if len(texts.starts) else np.zeros(0, np.uint8)
    stops = np.concatenate([[0], np.cumsum(_STOP[texts.data])])
    lower = _LOWER[texts.data]
    original, texts.data = texts.data, lower
    values = texts.hashes()[0]
    texts.data = original
    text = texts.text_of_word()
    same_text = np.zeros(len(first), bool)
    same_text[1:] = text[1:] == text[:-1]
    follows = same_text.copy()  # on a word of the same sentence
    follows[1:] &= stops[texts.starts[1:]] == stops[texts.ends[:-1]]
    number = _DIGIT[first]
    capital = (first >= ord("A")) & (first <= ord("Z"))
    opening = capital & ~follows
    odd = np.cumsum(opening) % 2 == 1
    near = np.minimum(np.searchsorted(_UNIT_HASHES, values), len(_UNIT_HASHES) - 1)
    is_unit = _UNIT_HASHES[near] == values
    yield Words(values, values, text, np.zeros(len(values), bool), np.ones(len(values), bool))
    for names in (np.zeros(len(first), bool), opening, opening & odd, opening & ~odd):
        name = (capital & follows) | names
        unit = is_unit & ~name
        words = np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], values)
        keep = np.ones(len(words), bool)  # a name of several words is one name
        keep[1:] = ~(name[1:] & name[:-1] & follows[1:])
        yield Words(words, values, text, number | name | unit, keep)


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of benchmark items; templates that are short or mostly placeholders say too little."""
    for batch in batches:
        rows = defaultdict(list)
        for texts in text_slices(batch.column("text"), _inside):
            seen = set()
            for number, made in enumerate(readings(texts)):
                edges = np.searchsorted(made.text, np.arange(texts.count + 1))
                for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    size = int(min(WINDOW, b - a))
                    if size < (5 if number else 1):
                        continue
                    for at, h in zip(range(a, b - size + 1), windows(made.words[a:b], size), strict=True):
                        start = int(made.at[at])
                        if 2 * made.slots[at : at + size].sum() <= size and (start, size, h) not in seen:
                            seen.add((start, size, h))
                            rows["hash"].append(int(h.astype(np.int64)))
                            rows["size"].append(size)
                            rows["item_id"].append(batch.column("item_id")[texts.first + i].as_py())
                            rows["row"].append(batch.column("row")[texts.first + i].as_py())
                            rows["start"].append(start - int(texts.word_offsets[i]))
                            rows["values"].append(made.values[at : at + size].astype(np.int64).tolist())
                            rows["slots"].append(made.slots[at : at + size].tolist())
        if rows:
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.list_(pa.int64()), pa.list_(pa.bool_())]
            yield pa.record_batch([pa.array(v, t) for v, t in zip(rows.values(), kinds, strict=True)], names=list(rows))


class _Index:
    """Some benchmark windows, found by hash."""

    def __init__(self, rows: list) -> None:
        self.by_size = {}
        for size in {r["size"] for r in rows}:
            own = sorted((r for r in rows if r["size"] == size), key=lambda r: r["hash"])
            hashes = np.array([r["hash"] for r in own], np.int64)
            known = np.zeros(1 << 20, bool)
            known[hashes & 0xFFFFF] = True
            self.by_size[size] = hashes, known, [((r["item_id"], r["row"], r["start"]), r["values"], r["slots"]) for r in own]

    def search(self, texts: Texts) -> Iterator[tuple[int, int, int]]:
        """(text, item, windows found) for the texts of a slice; a window found in several readings counts once."""
        hits: set[tuple] = set()
        for made in readings(texts):
            for size, (hashes, known, items) in self.by_size.items():
                found = windows(made.words, size).view(np.int64)
                at = np.flatnonzero(known[found & 0xFFFFF])
                at = at[made.text[at] == made.text[at + size - 1]]
                low, high = (np.searchsorted(hashes, found[at], side) for side in ("left", "right"))
                hit = low < high
                for p, a, b in zip(at[hit], low[hit], high[hit], strict=True):
                    values = made.values[p : p + size].view(np.int64).tolist()
                    for window, expected, slots in items[a:b]:
                        if _consistent(expected, values, slots):
                            hits.add((int(made.text[p]), int(made.at[p]), window))
        count = Counter((text, item) for text, _, (item, _, _) in hits)
        return ((t, i, n) for (t, i), n in sorted(count.items()))


def _consistent(expected: list[int], values: list[int], slots: list[bool]) -> bool:
    """Each value of the item stands for one value of the document throughout."""
    chosen: dict[int, int] = {}
    return all(chosen.setdefault(e, v) == v for e, v, s in zip(expected, values, slots, strict=True) if s)


def _indexes(benchmark: DataFrame) -> Iterator[_Index]:
    """The benchmark's windows in blocks of bounded size."""
    chosen = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    columns = "hash long, size int, item_id long, row long, start long, values array<long>, slots array<boolean>"
    rows = chosen.where("item_id is not null").mapInArrow(_index_rows, columns)
    blocks = rows.count() // BLOCK_WINDOWS + 1
    for block in range(blocks):
        yield _Index(rows.where(F.pmod(F.xxhash64("item_id", "start"), F.lit(blocks)) == block).collect())


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items in documents: doc_id, item_id and n_windows, the windows they share.

    Every document is held against every window of the benchmark, which is
    passed to the tasks in blocks of bounded size. Null and empty texts hold
    nothing; items of fewer than five words are found word for word only; rows
    that repeat a doc_id or item_id add up. Other columns are ignored.
    """
    schema, out = "doc_id long, item_id long, n_windows long", None
    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    for index in _indexes(benchmark):

        def search(batches: Iterator[pa.RecordBatch], index: _Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, found = batch.column("doc_id"), []
                for texts in text_slices(batch.column("text"), _inside):
                    found += [(ids[texts.first + t].as_py(), i, n) for t, i, n in index.search(texts)]
                yield pa.record_batch([pa.array([f[k] for f in found], pa.int64()) for k in range(3)], names=["doc_id", "item_id", "n_windows"])

        part = chosen.mapInArrow(search, schema)
        out = part if out is None else out.union(part)
    return out.groupBy("doc_id", "item_id").agg(F.sum("n_windows").alias("n_windows"))


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns; texts are treated as in `find_leaks`."""
    for index in _indexes(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], index: _Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for texts in text_slices(batch.column("text"), _inside):
                    clean[[texts.first + t for t, _, _ in index.search(texts)]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents
