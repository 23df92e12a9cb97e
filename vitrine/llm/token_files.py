"""Token ids of documents in Arrow files of equal-length sequences.

Documents are tokenized in doc_id order and joined into one stream of ids,
which each task cuts into sequences of equal length and writes as an Arrow
file: record batches of fixed-size lists, one for the ids and one for a mask
that is false on padding. As lists have a fixed size and files are not
compressed, a reader maps a file and finds any sequence without decoding. An
index table says where each document lies.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Sequences in one record batch.
BATCH_SEQUENCES = 256
# Texts tokenized at a time, and words whose ids a worker keeps.
BATCH_TEXTS, KEPT_WORDS = 200, 1_000_000
_INDEX = "doc_id long, file string, part int, begin long, n_tokens long"
# The tokenizer always cuts between a letter or digit and the marks that end a word.
_MARKS = re.compile(r"[^\w\s]+\Z")


class Encoder:
    """Ids of texts, equal to those of the tokenizer on whole texts, from remembered ids of their words.

    A text can be cut before a blank or line feed without changing its ids,
    unless white space comes before that; such texts are tokenized whole.
    """

    def __init__(self, tokenizer_json: str):
        # Spark runs a task on every core; threads of the library would only get in each other's way
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype(np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self._ids: dict[str, bytes | None] = {}  # of words with the blank or line feed before them; None: no cut after it

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array(self.dtype.char, e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters, each with the blank or line feed before it.

        The tokenizer cuts such a word nowhere but after a line feed, so it can
        go to the vocabulary directly, in the spelling that has a character per byte.
        """
        if not words:
            return []
        blank, feed = (self._spell(c)[0][0] for c in " \n")
        after_feed = self._encode(["\n"])[0]
        spelled = self._spell("".join(w if w[0] == "\n" else f" {w}" for w in words))[0][0].replace(feed, blank + feed)
        out = []
        for word in spelled.split(blank)[1:]:
            fed = word[0] == feed
            ids = array(self.dtype.char, [t.id for t in self._model.tokenize(word[1:] if fed else blank + word)]).tobytes()
            out.append(after_feed + ids if fed else ids)
        return out

    def _learn(self, words: set[str]) -> None:
        if len(self._ids) > KEPT_WORDS:
            self._ids.clear()
        marked, plain = {}, set()
        for word in words.difference(self._ids):
            if not word or word[-1].isspace():
                self._ids[word] = None
            elif not word[-1].isalnum() and (end := _MARKS.search(word)) and word[end.start() - 1].isalnum() and not any(a in word for a in self._added):
                marked[word] = word[: end.start()], end[0]
            else:
                plain.add(word)
        plain.update({stem for stem, _ in marked.values()}.difference(self._ids))
        letters = [w for w in plain if w.removeprefix("\n").isalpha() and not any(a in w for a in self._added)]
        self._ids.update(zip(letters, self._encode_letters(letters), strict=True))
        plain.difference_update(letters)
        self._ids.update(zip(plain, self._encode([w if w[0] == "\n" else f" {w}" for w in plain]), strict=True))
        marks = list({m for _, m in marked.values()})
        of_mark = dict(zip(marks, self._encode(marks), strict=True))
        self._ids.update({w: self._ids[stem] + of_mark[m] for w, (stem, m) in marked.items()})

    def __call__(self, texts: list[str]) -> list[bytes]:
        words = [t.replace("\n", " \n").split(" ") for t in texts]
        self._learn(set(chain.from_iterable(w[1:] for w in words)))
        known = [list(map(self._ids.__getitem__, w[1:])) for w in words]
        # the last word may end in white space, as nothing follows it, but then it isn't worth a case of its own
        cut = [None not in k and not w[0][-1:].isspace() for w, k in zip(words, known, strict=True)]
        starts = self._encode([w[0] if c else t for t, w, c in zip(texts, words, cut, strict=True)])
        return [b"".join([s, *k]) if c else s for s, k, c in zip(starts, known, cut, strict=True)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this worker, with the words that its earlier tasks have met."""
    return Encoder(tokenizer_json)


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return pafs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return pafs.FileSystem.from_uri(path)


class _SequenceWriter:
    """Cuts a stream of ids into padded sequences and writes them in batches."""

    def __init__(self, sink: pa.NativeFile, length: int, dtype: np.dtype):
        self._length, self._dtype, self._waiting, self._size = length, dtype, [], 0
        kinds = {"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)}
        self._schema = pa.schema(kinds)
        self._file = pa.ipc.new_file(sink, self._schema)

    def add(self, ids: bytes) -> None:
        self._waiting.append(ids)
        self._size += len(ids)
        if self._size >= BATCH_SEQUENCES * self._length * self._dtype.itemsize:
            self._write(last=False)

    def _write(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self._waiting), self._dtype)
        full = -(-len(ids) // self._length) * self._length if last else len(ids) // self._length * self._length
        padded = np.zeros(full, self._dtype)
        padded[: len(ids)] = ids[:full]
        mask = np.arange(full) < len(ids)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in (padded, mask)]
        if full:
            self._file.write_batch(pa.record_batch(lists, schema=self._schema))
        self._waiting = [ids[full:].tobytes()]
        self._size = len(self._waiting[0])

    def close(self) -> None:
        self._write(last=True)
        self._file.close()


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_json: str, end_id: int = 0, length: int = 2048
) -> DataFrame:
    """Write the ids of all documents under `folder` and return the index table.

    Every document's ids are followed by `end_id`. `folder` is a new folder
    that all executors and the driver share. Returns doc_id, file, part (order
    of the file), begin (place of the first id in its file) and n_tokens.

    Null text counts as empty and has the end id alone. Rows without a doc_id
    come first; rows that repeat a doc_id are written one by one, in text
    order. A task that is run again writes a new file, and only files in the
    index count. An empty table gives an empty index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part = _encoder(tokenizer_json), TaskContext.get().partitionId()
        end = np.array([end_id], encode.dtype).tobytes()
        files, root = _file_system(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
        writer, sink, at = None, None, 0
        for batch in batches:
            for row in range(0, batch.num_rows, BATCH_TEXTS):
                some = batch.slice(row, BATCH_TEXTS)
                if writer is None:
                    files.create_dir(root, recursive=True)
                    sink = files.open_output_stream(f"{root}/{name}")
                    writer = _SequenceWriter(sink, length, encode.dtype)
                sizes = []
                for ids in encode(some.column("text").to_pylist()):
                    writer.add(ids + end)
                    sizes.append(len(ids) // encode.dtype.itemsize + 1)
                begins = at + np.cumsum([0, *sizes])
                at = int(begins[-1])
                same = [pa.array([x] * len(sizes), t) for x, t in ((name, pa.string()), (part, pa.int32()))]
                yield pa.record_batch(
                    [some.column("doc_id"), *same, pa.array(begins[:-1], pa.int64()), pa.array(sizes, pa.int64())],
                    names=["doc_id", "file", "part", "begin", "n_tokens"],
                )
        if writer is not None:
            writer.close()
            sink.close()

    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return documents.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


class TokenFile:
    """Random access to the ids in one file, without reading the rest."""

    def __init__(self, folder: str, name: str):
        files, root = _file_system(folder)
        path = f"{root}/{name}"
        source = pa.memory_map(path) if isinstance(files, pafs.LocalFileSystem) else files.open_input_file(path)
        self._file = pa.ipc.open_file(source)
        self._batch_ids = BATCH_SEQUENCES * self._file.schema.field("ids").type.list_size
        starts, at = [], 0
        for i in range(self._file.num_record_batches):
            starts.append(at)
            at += len(self._values(i))
        self._starts = np.array(starts, np.int64)

    def _values(self, batch: int) -> np.ndarray:
        return self._file.get_batch(batch).column("ids").flatten().to_numpy(zero_copy_only=True)

    def ids(self, begin: int, count: int) -> np.ndarray:
        out, batch = [], int(np.searchsorted(self._starts, begin, "right")) - 1
        while count > 0:
            at = begin - self._starts[batch]
            out.append(self._values(batch)[at : at + count])
            begin, count, batch = begin + len(out[-1]), count - len(out[-1]), batch + 1
        return out[0] if len(out) == 1 else np.concatenate(out)


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the files under `folder` hold of each document.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (unsigned CRC-32 of its ids as little-endian 32-bit integers).
    """

    def read(key: tuple, rows: pa.Table) -> pa.Table:
        file = TokenFile(folder, key[0].as_py())
        places = zip(rows.column("begin").to_pylist(), rows.column("n_tokens").to_pylist(), strict=True)
        ids = (file.ids(begin, count) for begin, count in places)
        found = [(len(x), zlib.crc32(x.astype("<u4").tobytes())) for x in ids]
        columns = [rows.column("doc_id"), rows.column("start")]
        return pa.table([*columns, *(pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    index = spark.read.schema(_INDEX).parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        index.groupBy("file", "part").agg(F.sum("n_tokens").alias("size"))
        .select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    )  # one row per file
    return (
        index.join(files, "file")
        .select("file", "doc_id", "begin", "n_tokens", (F.col("base") + F.col("begin")).alias("start"))
        .groupBy("file")
        .applyInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )
