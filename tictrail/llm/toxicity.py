"""Toxicity scores from a weighted lexicon, learned from labelled documents and matched in folded text."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents that the lexicon is learned from, at most.
TRAINING_ROWS = 16_000
#: Letters of a word's beginning that a lexicon entry can hold; a beginning stands for all its inflections.
SHORTEST, LONGEST = 4, 12
#: Toxic documents an entry must occur in, and how far it must be from chance (log-likelihood ratio).
LEAST_DOCS, LEAST_RATIO = 3, 18.0
#: Phrases whose words are harmless together; further ones are learned.
HARMLESS = ("trash can", "trash bin", "clown fish", "trash collection")

#: Cyrillic and Greek letters, and the Latin letters they look like.
_LOOKALIKES = ("абвгеёзіїјкмнопрстухѕԁɡαβεικνορτυχ", "a6breeziijkmhonpctyxsdgabeiknoptux")
_SIGNS = str.maketrans("013457@$", "oieastas")
_SIGNS_IN_WORDS = re.compile(r"(?<=[^\W\d_])[013457@$]+|[013457@$]+(?=[^\W\d_])")


def _folding() -> dict[int, str]:
    """Accented Latin letters to their base letter, look-alikes to Latin, ASCII punctuation to blanks."""
    table = {c: unicodedata.normalize("NFKD", chr(c))[0] for c in range(0xC0, 0x250)}
    table |= {ord(a): b for a, b in zip(*_LOOKALIKES, strict=True)}
    return table | {c: " " for c in range(128) if not chr(c).isalnum()}


_FOLDING = _folding()


def fold(text: str | None) -> str:
    """Lower-case words between single signs of white space, look-alikes and digits in words read as letters."""
    lower = _SIGNS_IN_WORDS.sub(lambda m: m.group().translate(_SIGNS), (text or "").lower())
    return " " + lower.translate(_FOLDING) + " "


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in range(min(SHORTEST, len(word)), min(LONGEST, len(word)) + 1)]


@dataclass
class Model:
    """Entries with their weights, harmless phrases, and the coefficients that turn matches into a score."""

    weights: dict[str, float] = field(default_factory=dict)
    harmless: set[str] = field(default_factory=set)
    coefficients: tuple[float, float, float] = (-6.0, 0.0, 0.0)


class Scorer:
    def __init__(self, model: Model):
        self.model = model
        self.words = ahocorasick.Automaton()
        for entry, weight in model.weights.items():
            self.words.add_word(" " + entry, (len(entry) + 1, weight))
        for phrase in model.harmless:
            self.words.add_word(f" {phrase} ", (len(phrase) + 2, None))
        self.words.make_automaton()

    def hits(self, folded: str) -> dict[int, float]:
        """Where lexicon words begin, outside harmless phrases, with the greatest weight of each."""
        found: dict[int, float] = {}
        spared: list[tuple[int, int]] = []
        for end, (size, weight) in self.words.iter(folded) if len(self.words) else ():
            start = end - size + 1
            if weight is None:
                spared.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        return {s: w for s, w in found.items() if not any(a <= s < b for a, b in spared)} if spared else found

    def features(self, folded: str) -> tuple[float, float, float]:
        """1, the weight of all matches, and that weight per hundred words (both as logarithms)."""
        total = sum(self.hits(folded).values())
        return 1.0, math.log1p(total), math.log1p(100 * total / (20 + folded.count(" "))) if total else 0.0

    def score(self, text: str | None) -> float:
        z = sum(c * x for c, x in zip(self.model.coefficients, self.features(fold(text)), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def fit(texts: Sequence[str | None], toxic: Sequence[int], harmless: Sequence[str] = HARMLESS) -> Model:
    """Learns the lexicon, harmless phrases and coefficients from labelled texts."""
    folded = [fold(t) for t in texts]
    labels = np.array(toxic, dtype=float)
    n_toxic, n_clean = int(labels.sum()), int((1 - labels).sum())
    bad: Counter[str] = Counter()
    for text, label in zip(folded, toxic, strict=True):
        if label:
            bad.update({b for w in set(text.split()) for b in _beginnings(w)})
    bad = Counter({b: n for b, n in bad.items() if n >= LEAST_DOCS})
    good: Counter[str] = Counter()
    for text, label in zip(folded, toxic, strict=True):
        if not label:
            good.update({b for w in set(text.split()) for b in _beginnings(w) if b in bad})
    share = n_toxic / max(1, n_toxic + n_clean)
    weights: dict[str, float] = {}
    for entry in sorted(bad, key=lambda b: (len(b), b)):
        t, c = bad[entry], good[entry]
        ratio = 2 * (t * math.log(t / ((t + c) * share)) + (c * math.log(c / ((t + c) * (1 - share))) if c else 0))
        weight = math.log((t + 0.5) / (n_toxic + 1)) - math.log((c + 0.5) / (n_clean + 1))
        known = max((weights.get(entry[:n], 0.0) for n in range(1, len(entry))), default=0.0)
        if t > (t + c) * max(0.5, share) and ratio >= LEAST_RATIO and (not known or weight > known + 1):
            weights[entry] = weight
    model = Model(weights, {fold(p).strip() for p in harmless})
    scorer = Scorer(model)
    pairs: dict[str, list[int]] = {}
    for text, label in zip(folded, toxic, strict=True):
        for start in scorer.hits(text):
            before, after = text[:start].rsplit(None, 1)[-1:], text[start : start + 200].split(None, 2)[:2]
            for phrase in {" ".join(before + after[:1]), " ".join(after)}:
                pairs.setdefault(phrase, [0, 0])[int(label)] += 1
    model.harmless |= {p for p, (c, t) in pairs.items() if " " in p and c >= LEAST_DOCS and t <= c / 10}
    scorer = Scorer(model)
    x = np.array([scorer.features(t) for t in folded]).reshape(len(folded), 3)
    beta = np.zeros(3)
    for _ in range(30):  # Newton steps of a logistic regression with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (labels - p) - 0.05 * beta
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3), slope)
    model.coefficients = tuple(float(b) for b in beta)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """A model from at most `rows` labelled documents outside the held-out fifth, chosen by a hash of doc_id.

    The chosen texts are read by one task; their number is bounded.
    """
    chosen = (
        labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("_toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "_toxic")

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        model = fit(table["text"].to_pylist(), table["_toxic"].to_pylist())
        rows = [(k, v) for k, v in model.weights.items()] + [(f"{p} ", 0.0) for p in sorted(model.harmless)]
        rows += [("", c) for c in model.coefficients]
        return pa.table({"entry": [r[0] for r in rows], "value": [r[1] for r in rows]})

    learned = texts.groupBy(F.lit(0).alias("_all")).applyInArrow(train, "entry string, value double").collect()
    if not learned:
        return Model()
    return Model(
        {r.entry: r.value for r in learned if r.entry and not r.entry.endswith(" ")},
        {r.entry.strip() for r in learned if r.entry.endswith(" ")},
        tuple(r.value for r in learned if not r.entry),
    )


def with_toxicity(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """The documents with a score from 0 to 1 in `column`, replacing one of that name.

    Whole texts are scored, and nothing but the text counts.  Null and empty
    texts get the score of a text without matches.
    """
    docs = docs.drop(column)
    schema = docs.withColumn(column, F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            scores = pa.array([scorer.score(t.as_py()) for t in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, column])

    return docs.mapInArrow(score, schema)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and predicted label of every document, from labels outside the held-out fifth."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = with_toxicity(docs.select("doc_id", "text"), learn(docs, labels), "score")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
