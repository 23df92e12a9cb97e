"""Token ids of texts under a merge-type SentencePiece vocabulary, and texts from ids.

The library builds pieces by merging neighbours, best score first. A list of
pieces is what it would build exactly if every two neighbours in it are what
it would build from the two alone. So a text is read from left to right: take
the longest piece that starts here and fits the one before, else a shorter one,
else step back and remember the position as one that leads nowhere. Positions
are tried at most once, so long words without blanks take time in proportion.

No piece reaches over the start of a blank after another character, so words
are encoded one by one and remembered.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Words and pairs of neighbouring pieces that a worker remembers, and texts handled at a time.
KEPT_WORDS, PAIR_PLACES, BATCH_TEXTS = 800_000, 1 << 21, 500
_BLANK = "▁"

# The library writes one replacement character for each byte that is not part of a character.
codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCoder:
    """Encodes and decodes as the library does with the same model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self._library = SentencePieceProcessor(model_proto=model)
        every = range(self._library.get_piece_size())
        kinds = ("is_byte", "is_control", "is_unknown", "is_unused")
        special = {k: {i for i in every if getattr(self._library, k)(i)} for k in kinds}
        if special["is_unused"] or len(special["is_byte"]) != 256:
            raise ValueError("the vocabulary needs a piece for each byte and may hold no unused pieces")
        names = {i: self._library.id_to_piece(i) for i in every}
        self._bytes = {int(names[i][3:5], 16): i for i in special["is_byte"]}
        self._byte_ids = np.array([self._bytes[b] for b in range(256)])
        self._ids = {names[i]: i for i in every if not any(i in s for s in special.values())}
        self._scores = {piece: self._library.get_score(i) for piece, i in self._ids.items()}
        self._inside = {a + b for piece in self._ids for a, b in pairwise(piece)}  # neighbours that a piece can hold
        if any(pair[1] == _BLANK != pair[0] for pair in self._inside):
            raise ValueError("pieces may have blanks only at their start")
        apart = "" if any("\n" in piece for piece in self._ids) else "\n"
        self._words = re.compile(f"{_BLANK}*[^{_BLANK}{apart}]+|{_BLANK}+" + (f"|{apart}" if apart else "")).findall

        # A piece is named by its id, a character without one by its code above all ids.
        self._names, self._above = names, len(names)
        single = np.arange(0x110000) + self._above
        for piece, i in self._ids.items():
            if len(piece) == 1:
                single[ord(piece)] = i
        self._single = single
        # pieces that merging can build, and the longest other one that each starts with
        built = {piece for piece in self._ids if len(piece) > 1 and self._merge(piece) == [piece]}
        self._sizes, self._shorter = np.ones(self._above + len(single), np.int64), np.zeros(self._above, np.int64)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece in built:
            i = self._ids[piece]
            shorter = next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in built), None)
            self._sizes[i], self._shorter[i] = len(piece), self._ids[shorter] if shorter else single[ord(piece[0])]
            self._automaton.add_word(piece, i)
        self._automaton.make_automaton()

        self._known: dict[str, bytes] = {}
        # pairs of neighbours and whether they fit, each in the place that its hash gives
        self._pairs = np.full(PAIR_PLACES, -1)
        texts = {i: " ⁇ ".encode() for i in special["is_unknown"]} | {i: bytes([b]) for b, i in self._bytes.items()}
        texts |= {i: piece.replace(_BLANK, " ").encode() for piece, i in self._ids.items()}
        self._texts, self._control = texts, special["is_control"]
        self._starts_blank = {i for piece, i in self._ids.items() if piece[0] == _BLANK}

    def _merge(self, text: str) -> list[str]:
        """Merge neighbours that form a piece, best score first and the leftmost of equal ones, until none is left."""
        parts, scores = list(text), self._scores
        joins = [scores.get(a + b) for a, b in pairwise(parts)]
        while True:
            best, at = None, -1
            for i, score in enumerate(joins):
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joins[at]
            if at:
                joins[at - 1] = scores.get(parts[at - 1] + parts[at])
            if at < len(joins):
                joins[at] = scores.get(parts[at] + parts[at + 1])

    def _name(self, piece: int) -> str:
        return self._names[piece] if piece < self._above else chr(piece - self._above)

    def _fits(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Whether merging the text of two pieces gives these two again; nothing (-1) before a piece always fits."""
        keys = (before + 1) * len(self._sizes) + pieces << 1
        places = (keys * 0x9E3779B97F4A7C1 >> 20) % PAIR_PLACES
        held = self._pairs[places]
        new = np.flatnonzero(held >> 1 != keys >> 1)
        if len(new):
            _, first, same = np.unique(keys[new], return_index=True, return_inverse=True)
            first = new[first]
            found = keys[first] | np.fromiter(map(self._pair_fits, before[first].tolist(), pieces[first].tolist()), np.int64, len(first))
            self._pairs[places[first]] = found
            held[new] = found[same]
        return (held & 1).astype(bool)

    def _pair_fits(self, before: int, piece: int) -> bool:
        if before < 0:
            return True
        a, b = self._name(before), self._name(piece)
        return a[-1] + b[0] not in self._inside or self._merge(a + b) == [a, b]

    def _pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all words, one word after the other, and the number of characters before each."""
        text = "".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        starts = np.concatenate([[0], ends[:-1]])
        word_of = np.repeat(np.arange(len(words)), ends - starts)
        longest = np.append(self._single[np.frombuffer(text.encode("utf-32-le"), np.uint32)], 0)
        found = np.fromiter(self._automaton.iter(text), "i8,i8")
        last, piece = found["f0"], found["f1"]
        first = last + 1 - self._sizes[piece]
        inside = word_of[np.maximum(first, 0)] == word_of[last]
        longest[first[inside]] = piece[inside]  # longer ones end, and so come, later

        # All words are read at once: where each stands, the piece it tries there and the one before.
        chosen, back = np.full(len(text), -1), np.zeros(len(text) + 1, np.int64)
        failed = np.zeros(len(text) // 8 + 1, np.uint8)  # a bit per position
        at, before = starts.copy(), np.full(len(words), -1)
        piece = longest[at]
        while len(at):
            to = at + self._sizes[piece]
            good = self._fits(before, piece) & (failed[to >> 3] >> (to & 7).astype(np.uint8) & 1 == 0)
            bad = np.flatnonzero(~good)
            if len(bad):
                stuck = self._sizes[piece[bad]] == 1
                short, stuck = bad[~stuck], bad[stuck]
                piece[short] = self._shorter[piece[short]]
                # nothing fits here: try the piece before again, which now leads to a failed position
                np.bitwise_or.at(failed, at[stuck] >> 3, (1 << (at[stuck] & 7)).astype(np.uint8))
                at[stuck] = back[at[stuck]]
                piece[stuck] = chosen[at[stuck]]
                chosen[at[stuck]] = -1
                first = starts[stuck] == at[stuck]
                before[stuck] = np.where(first, -1, chosen[back[at[stuck]]])
            on = np.flatnonzero(good)
            chosen[at[on]], back[to[on]] = piece[on], at[on]
            before[on], at[on] = piece[on], to[on]
            piece[on] = longest[to[on]]
            if (at == ends).any():
                left = at < ends
                at, before, piece, starts, ends = (x[left] for x in (at, before, piece, starts, ends))
        places = np.flatnonzero(chosen >= 0)
        return chosen[places], places

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words."""
        pieces, places = self._pieces(words)
        unknown = pieces >= self._above  # characters that the vocabulary lacks are written as their bytes
        codes = pieces[unknown] - self._above
        sizes = np.ones(len(pieces), np.int64)
        sizes[unknown] += (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        ids = np.repeat(pieces, sizes)
        ids[np.repeat(unknown, sizes)] = self._byte_ids[np.frombuffer("".join(map(chr, codes)).encode(), np.uint8)]
        data = ids.astype(np.int32).tobytes()
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        cuts = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.searchsorted(places, ends)])] * 4
        self._known.update({w: data[a:b] for w, (a, b) in zip(words, pairwise(cuts.tolist()), strict=True)})

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers."""
        words = [self._words(t) for t in self._library.normalize(texts)]
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        if new := list(set(chain.from_iterable(words)).difference(self._known)):
            self._learn(new)
        return [b"".join(map(self._known.__getitem__, w)) for w in words]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the blank that encoding puts before a text goes again."""
        parts: list[list[int]] = [[]]
        if self._control.isdisjoint(ids):
            parts = [ids]
        else:  # control ids have no text but end a run of bytes
            for i in ids:
                parts.append([]) if i in self._control else parts[-1].append(i)
        text = "".join([b"".join(map(self._texts.__getitem__, p)).decode("utf-8", "each-byte") for p in parts])
        first = next((p[0] for p in parts if p), None)
        return text[1:] if first in self._starts_blank else text


@lru_cache(maxsize=1)
def _coder(model: bytes) -> PieceCoder:
    """The coder of this worker, with the words that its earlier tasks have met."""
    return PieceCoder(model)


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """Each document's doc_id and its piece ids, without begin and end marks.

    `model` holds the bytes of the vocabulary's file. Null and empty texts have
    no ids; repeated rows and null doc_ids are kept; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                some = batch.slice(at, BATCH_TEXTS)
                ids = coder.encode([t or "" for t in some.column(1).to_pylist()])
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.record_batch([some.column(0), pa.ListArray.from_arrays(pa.array(ends), flat)], names=["doc_id", "ids"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, ids array<int>")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids and the text that the ids stand for; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                some = batch.slice(at, BATCH_TEXTS)
                texts = pa.array([coder.decode(x or []) for x in some.column(1).to_pylist()], pa.string())
                yield pa.record_batch([*some.columns, texts], names=["doc_id", "ids", "text"])

    doc_id = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {doc_id}, ids array<int>, text string")
