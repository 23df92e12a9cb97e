"""Personal data in documents, found by patterns and a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers that are
written by the book. A conditional random field then labels all tokens with a
digit or an at sign in a document together. Neighbours influence each other, and
so do distant tokens with the same letters and digits, however they are
punctuated: what is clearly a phone number in one place is one elsewhere.
Messages pass along both kinds of links until the labels agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Documents that the field learns from; their pattern spans serve as labels.
TRAINING_DOCUMENTS = 3_000
# Probability from which a token outside all pattern spans counts as personal data.
CERTAIN = 0.9

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]")
_TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
_BEFORE = re.compile(r"([^\x20\x09-\x0D]*)[\x20\x09-\x0D]*$")
_CORE = re.compile(r"[+0-9A-Za-z](?:.*[0-9A-Za-z])?", re.DOTALL)

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by kind, then start."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((0, start, last := m.end()))
    if _DIGITS.search(text):
        found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16 and 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
        if "+" in text:
            found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGITS.findall(m[0])) <= 15]
    return found


def _shape(token: str) -> str:
    """A token with runs of digits and letters written as their kind and rough length."""
    return re.sub(r"[0-9]+|[^\W\d_]+", lambda m: ("9" if m[0][0] in "0123456789" else "a") + str(min(len(m[0]), 9)), token[:200])


class _Tokens:
    """Tokens of a text that could be personal data, with features and links."""

    def __init__(self, text: str):
        self.spans = [m.span() for m in _TOKEN.finditer(text)]
        self.features, links, seen, end = [], [], {}, -9
        for i, (a, b) in enumerate(self.spans):
            token, before = text[a:b], _BEFORE.search(text, max(0, a - 40), a)[1]
            close = a - end <= 1
            self.features.append([f"s{_shape(token)}", f"b{_shape(before)}" if close else f"w{before.lower()}", f"@{'@' in token}", f"+{token[0]}", f"c{close}"])
            if close:
                links.append((i - 1, i, 0))
            core = re.sub(r"[\W_]", "", token).lower()
            if core in seen and len(core) > 3:
                links.append((seen[core], i, 1))  # a chain through all equal tokens
            seen[core], end = i, b
        self.links = np.array(links, np.int64).reshape(-1, 3)

    def labels(self, spans: list[Span]) -> np.ndarray:
        """Kind + 1 of the span that covers each token, 0 without one."""
        out = np.zeros(len(self.spans), np.int64)
        for kind, start, end in spans:
            for i, (a, b) in enumerate(self.spans):
                if a < end and start < b:
                    out[i] = kind + 1
        return out


class Field:
    """Weights of features and links, and inference by loopy belief propagation."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self.links = np.zeros((2, 1 + len(KINDS), 1 + len(KINDS)))

    def fit(self, texts: list[str], steps: int = 60, rate: float = 0.5) -> None:
        """Learn feature weights by logistic regression and link weights from how often labels meet."""
        rows, labels, names = [], [], {}
        meet = np.ones((2, 1 + len(KINDS), 1 + len(KINDS)))
        for text in texts:
            tokens = _Tokens(text)
            own = tokens.labels(pattern_spans(text))
            rows += [[names.setdefault(f, len(names)) for f in fs] for fs in tokens.features]
            labels += own.tolist()
            a, b, kind = tokens.links.T
            np.add.at(meet, (kind, own[a], own[b]), 1)
        if not rows:
            return
        x, y = np.array(rows), np.eye(1 + len(KINDS))[labels]
        weights, past = np.zeros((len(names), y.shape[1])), np.full((len(names), y.shape[1]), 1e-3)
        for _ in range(steps):
            error = self._normal(weights[x].sum(1)) - y
            change = 1e-3 * weights
            for column in x.T:
                np.add.at(change, column, error / len(x))
            past += change**2
            weights -= rate * change / np.sqrt(past)
        self.weights = {n: weights[i] for n, i in names.items()}
        apart = meet.sum(2, keepdims=True) * meet.sum(1, keepdims=True) / meet.sum((1, 2), keepdims=True)
        self.links = np.log(meet / apart)

    @staticmethod
    def _normal(scores: np.ndarray) -> np.ndarray:
        out = np.exp(scores - scores.max(-1, keepdims=True))
        return out / out.sum(-1, keepdims=True)

    def marginals(self, tokens: _Tokens, known: np.ndarray, rounds: int = 10) -> np.ndarray:
        """Probability of each label of each token; tokens with a known label keep it."""
        none = np.zeros(1 + len(KINDS))
        alone = np.array([sum((self.weights.get(f, none) for f in fs), none) for fs in tokens.features])
        alone[known > 0] = -50
        alone[known > 0, known[known > 0]] = 0
        if not len(tokens.links):
            return self._normal(alone)
        a, b, kind = tokens.links.T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        pair = np.exp(np.concatenate([self.links[kind], self.links[kind].transpose(0, 2, 1)]))
        messages, back = np.zeros((len(source), alone.shape[1])), np.roll(np.arange(len(source)), len(a))
        for _ in range(rounds):
            belief = alone.copy()
            np.add.at(belief, target, messages)
            sent = np.log(np.einsum("el,elk->ek", self._normal(belief[source] - messages[back]), pair))
            sent -= sent.max(1, keepdims=True)
            done = np.abs(sent - messages).max() < 1e-4
            messages = (messages + sent) / 2
            if done:
                break
        belief = alone.copy()
        np.add.at(belief, target, messages)
        return self._normal(belief)

    def spans(self, text: str, base: list[Span]) -> list[Span]:
        """Spans of tokens outside all pattern spans that are personal data almost certainly."""
        tokens = _Tokens(text)
        known = tokens.labels(base)
        if not len(known) or known.all():
            return []
        chance = self.marginals(tokens, known)
        best = chance.argmax(1)
        added: list[list[int]] = []
        for i in np.flatnonzero((known == 0) & (best > 0) & (chance.max(1) >= CERTAIN)):
            a, b = tokens.spans[i]
            core = _CORE.search(text, a, b)
            if core is None:
                continue
            if added and added[-1][0] == best[i] - 1 and added[-1][3] == i - 1 and a - added[-1][2] <= 3:
                added[-1][2:] = core.end(), i
            else:
                added.append([int(best[i]) - 1, core.start(), core.end(), i])
        return [(k, a, b) for k, a, b, _ in added]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in each document, one row per input row.

    Returns doc_id, base (spans of the patterns) and added (spans that only the
    field finds), arrays of kind (index into KINDS), start and end in code
    points, by kind, then start. Added spans never overlap base ones.

    The field learns from up to TRAINING_DOCUMENTS documents with a digit or
    an at sign. Null text counts as empty; rows that repeat a doc_id are
    searched one by one. Other columns are ignored.
    """
    span = "array<struct<kind:int,start:int,end:int>>"
    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sample = chosen.where(F.col("text").rlike("[0-9@]")).orderBy(F.xxhash64("text"), "text").limit(TRAINING_DOCUMENTS)
    field = Field()
    field.fit([r.text for r in sample.select("text").collect()])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "start", "end")]))
        for batch in batches:
            base, added = [], []
            for text in batch.column("text"):
                text = text.as_py()
                base.append(pattern_spans(text))
                added.append(sorted(field.spans(text, base[-1])) if "@" in text or _DIGITS.search(text) else [])
            named = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in column], kind) for column in (base, added)]
            yield pa.record_batch([batch.column("doc_id"), *named], names=["doc_id", "base", "added"])

    return chosen.mapInArrow(search, f"doc_id long, base {span}, added {span}")


def personal_data_report(found: DataFrame) -> DataFrame:
    """Counts per kind and written spans (kind:start:end, comma-joined) of `find_personal_data`."""
    names = F.array(*[F.lit(k) for k in KINDS])

    def written(spans: Column) -> Column:
        each = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(each, ",")

    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    every = written(F.sort_array(F.concat("base", "added")))
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(written(F.col("base")), 256).alias("base_sha256"), every.alias("spans"), F.size("added").cast("long").alias("n_added"))
