"""Toxic documents, found by a convolutional text classifier trained in numpy.

Words are embedded through hashes of the word and of its first letters.
Filters of several widths slide over the words, each keeps its strongest answer
in the document (max pooling), and a logistic layer turns these into a score.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from vitrine.llm.words import Texts, text_slices
from vitrine.session import checkpoint_dir

BUCKETS, SIZE, FILTERS, WIDTHS, PREFIXES = 1 << 16, 8, 8, (1, 2, 3), (4, 5, 6, 7)
# Score from which a document counts as toxic, unless its language has a threshold of its own.
THRESHOLD = 0.7
# Labelled texts that one task learns from, and parts in which the tasks' models are averaged.
TASK_TEXTS, MODEL_PARTS = 5_000, 512

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _features(texts: Texts) -> np.ndarray:
    """Buckets of each word: of the word itself and of its beginnings, each kind in its own part."""
    hashed = texts.hashes(*PREFIXES)
    return np.stack([(h % np.uint64(BUCKETS)).astype(np.int32) + i * BUCKETS for i, h in enumerate(hashed)])


def _slices(column: pa.Array) -> Iterator[Texts]:
    return text_slices(column, lambda data: _LETTER[data], _LOWER)


class Classifier:
    """Embeddings, filters (one matrix per place in a filter) and the logistic layer."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.embeddings = np.zeros(((1 + len(PREFIXES)) * BUCKETS, SIZE), np.float32)
        self.embeddings[:, 1:] = rng.normal(0, 0.02, (len(self.embeddings), SIZE - 1))
        self.filters = rng.normal(0, 0.1, (sum(WIDTHS), SIZE, FILTERS)).astype(np.float32)
        self.output = rng.normal(0, 0.1, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.float32(0)

    def _pool(self, buckets: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest answer of each filter in each text (0 at least) and the answers of all places."""
        words = self.embeddings[buckets[0]]
        for more in buckets[1:]:
            words = words + self.embeddings[more]
        all_parts = words @ self.filters.transpose(1, 0, 2).reshape(SIZE, -1)
        ends = np.repeat(np.cumsum(sizes), sizes)
        answers, part = np.empty((len(words), len(WIDTHS) * FILTERS), np.float32), 0
        for k, width in enumerate(WIDTHS):
            out = answers[:, k * FILTERS : (k + 1) * FILTERS]
            out[:] = all_parts[:, part * FILTERS : (part + 1) * FILTERS]
            for j in range(1, width):  # places beyond the end of the text add nothing
                at = np.arange(len(words) - j)
                within = (at + j < ends[: len(at)])[:, None]
                out[: len(at)] += all_parts[j:, (part + j) * FILTERS : (part + j + 1) * FILTERS] * within
            part += width
        pooled = np.zeros((len(sizes), answers.shape[1]), np.float32)
        filled = np.flatnonzero(sizes)
        if len(filled):
            pooled[filled] = np.maximum(np.maximum.reduceat(answers, (np.cumsum(sizes) - sizes)[filled]), 0)
        return pooled, answers

    def _score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias, -30, 30, dtype=np.float64)))

    def score(self, column: pa.Array) -> np.ndarray:
        """Score from 0 to 1 of each text of a column; texts without words get the score of no evidence."""
        parts = [self._score(self._pool(_features(t), t.n_words)[0]) for t in _slices(column)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def start(self, counts: np.ndarray, n_texts: np.ndarray) -> None:
        """Begin with words that matter, from the other and the toxic texts: how many have each bucket, and how many there are.

        The first embedding dimension becomes the log odds of toxic and other
        texts that have the bucket, and one filter of each width reads it.
        """
        odds = np.log((counts[1] + 3) / (counts[0] + 3)) - np.log((n_texts[1] + 3) / (n_texts[0] + 3))
        self.embeddings[:, 0] = np.clip(odds, -2, 6) / 2
        starts = np.cumsum([0, *WIDTHS[:-1]])
        self.filters[starts, 0, 0] = 1
        self.output[::FILTERS] = 1
        self.bias = np.float32(-4)

    def values(self) -> np.ndarray:
        """All that training changes, in one row."""
        return np.concatenate([self.embeddings.ravel(), self.filters.ravel(), self.output, [self.bias]], dtype=np.float32)

    def take(self, values: np.ndarray) -> None:
        """Set what `values` returns; NaN keeps a value as it is."""
        at = 0
        for own in (self.embeddings, self.filters, self.output):
            new = values[at : at + own.size].reshape(own.shape)
            np.copyto(own, new, where=~np.isnan(new))
            at += own.size
        self.bias = self.bias if np.isnan(values[at]) else np.float32(values[at])

    def fit(self, column: pa.Array, toxic: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.05, seed: int = 0) -> None:
        """Train on labelled texts with Adagrad; both classes weigh the same."""
        texts = _text_features(column)
        if not texts:
            return
        rng = np.random.default_rng(seed)
        past = [np.full_like(x, 0.1) for x in (self.embeddings, self.filters, self.output)]
        shifts = np.concatenate([np.arange(w) for w in WIDTHS])
        weights = len(toxic) / (2 * np.maximum(np.bincount(toxic, minlength=2), 1))
        for _ in range(min(100, -(-steps * batch // len(texts)))):  # few texts are soon learnt
            order = rng.permutation(len(texts))
            for chosen in np.split(order, range(batch, len(order), batch)):
                sizes = np.array([texts[i].shape[1] for i in chosen])
                if not sizes.sum():
                    continue
                buckets = np.concatenate([texts[i] for i in chosen], axis=1)
                pooled, answers = self._pool(buckets, sizes)
                error = ((self._score(pooled) - toxic[chosen]) * weights[toxic[chosen]] / len(chosen)).astype(np.float32)
                text = np.repeat(np.arange(len(sizes)), sizes)
                ends = np.cumsum(sizes)
                # the first place where each filter gives its strongest answer in each text
                place, column_of = np.nonzero((answers == pooled[text]) & (answers > 0))
                _, first = np.unique(text[place] * answers.shape[1] + column_of, return_index=True)
                place, column_of = place[first], column_of[first]
                gradient = (error[text[place]] * self.output[column_of])[:, None]
                d_filters, touched, changes = np.zeros_like(self.filters), [], []
                for part, (k, shift) in enumerate(zip(np.repeat(np.arange(len(WIDTHS)), WIDTHS), shifts, strict=True)):
                    own = (column_of // FILTERS == k) & (place + shift < ends[text[place]])
                    at, filter_of, g = buckets[:, place[own] + shift], column_of[own] % FILTERS, gradient[own]
                    np.add.at(d_filters[part].T, filter_of, self.embeddings[at].sum(0) * g)
                    touched.append(at)
                    changes.append(self.filters[part].T[filter_of] * g)
                for value, seen, change in ((self.filters, past[1], d_filters), (self.output, past[2], error @ pooled)):
                    seen += change**2
                    value -= rate * change / np.sqrt(seen)
                self.bias -= np.float32(rate * error.sum())
                rows, where = np.unique(np.concatenate(touched, axis=1), return_inverse=True)
                d_embeddings = np.zeros((len(rows), SIZE), np.float32)
                np.add.at(d_embeddings, where.reshape(len(buckets), -1), np.concatenate(changes)[None])
                past[0][rows] += d_embeddings**2
                self.embeddings[rows] -= rate * d_embeddings / np.sqrt(past[0][rows])

    def calibrate(self, lowest: np.ndarray, highest: np.ndarray, counts: np.ndarray) -> float:
        """Shift all scores so that THRESHOLD makes the fewest errors, and return by how much.

        Texts are in groups of nearly equal scores, rising: with the lowest and highest log odds of
        each group, and in `counts` its other and its toxic texts.
        """
        # errors when the first k groups pass as clean, for each k that leaves some on both sides
        errors = (np.cumsum(counts[1]) + counts[0].sum() - np.cumsum(counts[0]))[:-1]
        best = np.flatnonzero(errors == errors.min())
        widest = best[np.argmax((lowest[1:] - highest[:-1])[best])]
        shift = np.log(THRESHOLD / (1 - THRESHOLD)) - (highest[widest] + lowest[widest + 1]) / 2
        self.bias += np.float32(shift)
        return float(shift)


def _text_features(column: pa.Array) -> list[np.ndarray]:
    texts = []
    for t in _slices(column):
        made = _features(t)
        texts += [made[:, a:b] for a, b in zip(t.word_offsets[:-1], t.word_offsets[1:], strict=True)]
    return texts


def _split(rows: pa.Table, seed: int, held: bool) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Texts, labels and languages of the quarter kept from training, or of the others."""
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    rows = rows.filter(pa.array((np.random.default_rng(seed).random(len(rows)) < 0.25) == held))
    texts, languages = (pa.concat_arrays(rows.column(c).chunks) if len(rows) else pa.array([], pa.string()) for c in ("text", "lang"))
    return texts, rows.column("toxic").to_numpy().astype(np.int64), languages


def _pack(rows: pa.Table) -> pa.Table:
    """All rows of a task in one compressed value."""
    sink = pa.BufferOutputStream()
    rows = rows.select(["doc_id", "text", "lang", "toxic"]).combine_chunks()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(rows)
    return pa.table({"rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def _on_each(packed: DataFrame, made: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """What `made` returns for the rows of each task."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("rows"):
                yield from made(pa.ipc.open_stream(data.as_buffer()).read_all()).to_batches()

    return packed.mapInArrow(unpack, schema)


def _likely_labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents with a label and few of the others, so that few texts travel to be joined with their labels.

    Labels are marked in a bitmap, which every task gets: 16 bits for each, 16 MB at most.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(min(16 * labels.count() + 1, 1 << 27)))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = labels.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return documents.join(F.broadcast(marks), (part == F.col("_part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), "leftsemi")


def train(documents: DataFrame, labels: DataFrame, seed: int = 0) -> tuple[Classifier, dict[str, float]]:
    """A classifier and thresholds by language, from all labelled documents.

    `labels` has doc_id and toxic; rows with a null are left out. Three quarters
    of the labelled documents train the classifier: word odds are counted over
    all of them, then tasks fit it to some thousand texts each, and the values
    that they change are averaged. The other quarter sets thresholds. First all scores are shifted
    so that THRESHOLD makes the fewest errors. Then each language with 20 rows of
    both classes gets the threshold between 0.5 and 0.9 with the fewest errors of
    its own; other languages use THRESHOLD. Without labels the classifier finds
    nothing toxic. The driver holds the model and counts, but no texts. The texts of
    each task are brought together once and kept compressed for all passes.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    valid = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang")
    chosen = _likely_labelled(texts, valid).join(valid.hint("merge"), "doc_id")  # labels may outgrow a task's memory
    tasks = -(-documents.select("doc_id").join(valid, "doc_id").count() // TASK_TEXTS)
    model = Classifier(seed)
    model.bias = np.float32(-4)
    if not tasks:
        return model, {}
    by_task = chosen.groupBy(F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(tasks)).alias("task"))
    packed = by_task.applyInArrow(_pack, "rows binary").checkpoint()

    def count(rows: pa.Table) -> pa.Table:
        """How many texts of either class have each bucket; bucket -1 is in all."""
        texts, toxic, _ = _split(rows, seed, held=False)
        counts = np.zeros((2, 1 + BUCKETS * (1 + len(PREFIXES))), np.int64)
        for x, y in zip(_text_features(texts), toxic, strict=True):
            counts[y, np.unique(x) + 1] += 1
        counts[:, 0] = np.bincount(toxic, minlength=2)
        used = np.flatnonzero(counts.any(0))
        return pa.table({"bucket": used - 1, "clean": counts[0, used], "toxic": counts[1, used]})

    found = _on_each(packed, count, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, 1 + len(model.embeddings)))
    counts[:, found.column("bucket").to_numpy() + 1] = found.column("clean").to_numpy(), found.column("toxic").to_numpy()
    model.start(counts[:, 1:], counts[:, 0])
    begun = spark.sparkContext.broadcast(model)  # of fixed size

    def learn(rows: pa.Table) -> pa.Table:
        own, before = copy.deepcopy(begun.value), begun.value.values()
        texts, toxic, _ = _split(rows, seed, held=False)
        own.fit(texts, toxic, seed=seed)
        after = own.values()
        parts = np.array_split(np.where(after == before, np.float32(np.nan), after), MODEL_PARTS)
        return pa.table({"part": np.arange(MODEL_PARTS), "changed": pa.array([x.tobytes() for x in parts], pa.binary())})

    def average(rows: pa.Table) -> pa.Table:
        """Mean of each value over the tasks that changed it, else NaN; most words are in the texts of few."""
        total, n = 0.0, 0
        for row in sorted(rows.column("changed").to_pylist()):
            own = np.frombuffer(row, np.float32)
            total, n = total + np.nan_to_num(own.astype(np.float64)), n + ~np.isnan(own)
        mean = np.where(n > 0, total / np.maximum(n, 1), np.nan).astype(np.float32)
        return pa.table({"part": rows.column("part")[:1], "changed": pa.array([mean.tobytes()], pa.binary())})

    schema = "part long, changed binary"
    changed = _on_each(packed, learn, schema).groupBy("part").applyInArrow(average, schema).collect()
    model = copy.deepcopy(model)
    model.take(np.concatenate([np.frombuffer(r.changed, np.float32) for r in sorted(changed, key=lambda r: r.part)]))
    return model, _set_thresholds(spark, model, packed, seed)


def _set_thresholds(spark: SparkSession, model: Classifier, packed: DataFrame, seed: int) -> dict[str, float]:
    """Calibrate the model on the texts kept from training, and return thresholds by language."""
    learnt = spark.sparkContext.broadcast(copy.deepcopy(model))

    def answer(rows: pa.Table) -> pa.Table:
        """Log odds of the scores."""
        texts, toxic, languages = _split(rows, seed, held=True)
        scores = np.clip(learnt.value.score(texts), 1e-9, 1 - 1e-9)
        return pa.table({"lang": languages, "toxic": toxic, "answer": np.log(scores / (1 - scores))})

    answers = _on_each(packed, answer, "lang string, toxic long, answer double")
    # at most some ten thousand groups of each language, whatever the number of texts
    found = answers.groupBy("lang", F.rint(F.col("answer") * 1000).alias("near")).agg(
        F.count_if(F.col("toxic") == 0).alias("clean"), F.sum("toxic").alias("toxic"), F.min("answer").alias("lowest"), F.max("answer").alias("highest")
    ).toArrow()
    counts = np.stack([found.column(c).to_numpy() for c in ("clean", "toxic")])
    if not counts.sum(1).all():
        return {}
    each, place = np.unique(found.column("near").to_numpy(), return_inverse=True)
    lowest, highest = np.full(len(each), np.inf), np.full(len(each), -np.inf)
    np.minimum.at(lowest, place, found.column("lowest").to_numpy())
    np.maximum.at(highest, place, found.column("highest").to_numpy())
    shift = model.calibrate(lowest, highest, np.stack([np.bincount(place, c, len(each)) for c in counts])) if len(each) > 1 else 0.0
    scores = 1 / (1 + np.exp(-(found.column("lowest").to_numpy() + shift)))
    languages = np.array(found.column("lang").to_pylist(), object)
    thresholds, steps = {}, np.array([0.7, 0.65, 0.75, 0.6, 0.8, 0.55, 0.85, 0.5, 0.9])
    for language in {x for x in languages if x is not None}:
        clean, toxic = counts[:, languages == language]
        if min(clean.sum(), toxic.sum()) >= 20:
            own = scores[languages == language]
            thresholds[language] = float(steps[np.argmin([clean[own >= s].sum() + toxic[own < s].sum() for s in steps])])
    return thresholds


def score_documents(documents: DataFrame, model: Classifier) -> DataFrame:
    """The documents with a column `toxicity` (0 to 1) added.

    The whole text is read and nothing else; null counts as empty. A column of
    that name in the input is replaced.
    """
    documents = documents.drop("toxicity")
    schema = StructType([*documents.schema.fields]).add("toxicity", DoubleType())
    shared = documents.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("toxicity", pa.array(shared.value.score(batch.column("text"))))

    return documents.mapInArrow(score, schema)


def is_toxic(thresholds: dict[str, float]) -> Column:
    """Whether a scored document reaches the threshold of its language."""
    own = F.lit(THRESHOLD)
    for language, threshold in sorted(thresholds.items()):
        own = F.when(F.col("lang") == language, threshold).otherwise(own)
    return F.col("toxicity") >= own
