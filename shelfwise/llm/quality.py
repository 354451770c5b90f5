"""A text quality classifier, co-trained from two views of each document."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents to learn from: at most this many with a label, and about as many without.
TRAINING_ROWS = 20_000
SOURCE_SLOTS, LANGUAGE_SLOTS = 64, 16
#: Only documents this unlikely to be good are rejected: losing good text costs more than keeping some bad.
KEEP_FROM = 0.2
_SIGNS = [ord(c) for c in "!?.,:;|#$%&*@<>{}[]()/\\\"'-_=+~^"]


def text_features(text: str | None) -> list[float]:
    """What the text itself shows: shares of kinds of characters, word lengths, and how much it repeats."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.bincount(data, minlength=256)
    size = max(len(data), 1)
    words, lines = (text or "").split(), (text or "").split("\n")
    n = max(len(words), 1)
    upper, digits = counts[65:91].sum(), counts[48:58].sum()
    lengths = np.fromiter(map(len, words or [""]), np.float64, n)
    ending = sum(line.rstrip().endswith((".", "!", "?")) for line in lines)
    distinct = len(set(words))
    return [
        upper / size, digits / size, counts[97:123].sum() / size, counts[128:].sum() / size,
        *(math.sqrt(counts[sign] / size) for sign in _SIGNS),
        math.log1p(len(words)), distinct / n, distinct / math.sqrt(n), len(set(lines)) / len(lines),
        lengths.mean(), lengths.std(),
        math.log1p(n / len(lines)), ending / len(lines), float(not words),
    ]


def page_features(source: str | None, language: str | None, chars: float | None) -> list[float]:
    """What is known of the page besides its text: source, language and stated length."""
    from zlib import crc32

    row = [0.0] * (SOURCE_SLOTS + LANGUAGE_SLOTS)
    row[crc32((source or "").encode()) % SOURCE_SLOTS] = 1.0
    row[SOURCE_SLOTS + crc32((language or "").encode()) % LANGUAGE_SLOTS] = 1.0
    length = math.log1p(max(chars or 0, 0)) if chars is None or chars == chars else 0.0
    return [*row, length, (length - 7) ** 2, float(length < 5)]


@dataclass
class Logistic:
    """A logistic regression on standardized features, fitted by Newton's method."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> Logistic:
        rows = rows.astype(np.float64)
        mean, scale = rows.mean(axis=0), np.maximum(rows.std(axis=0), 1e-3)
        x = np.hstack([(rows - mean) / scale, np.ones((len(rows), 1))])
        ridge = np.full(x.shape[1], penalty)
        ridge[-1] = 1e-6
        weights = np.zeros(x.shape[1])
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (chance - labels) + ridge * weights
            curve = (x * (chance * (1 - chance) + 1e-9)[:, None]).T @ x + np.diag(ridge)
            step = np.linalg.solve(curve, slope)
            weights -= step
            if np.abs(step).max() < 1e-6:
                break
        return cls(mean, scale, weights)

    def logit(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of a good document."""
        return np.clip((rows - self.mean) / self.scale, -10, 10) @ self.weights[:-1] + self.weights[-1]


@dataclass
class QualityModel:
    """One classifier per view, and one that calibrates and combines their log odds."""

    text: Logistic
    page: Logistic
    combined: Logistic

    def chance(self, text_rows: np.ndarray, page_rows: np.ndarray) -> np.ndarray:
        """The probability that each document is good."""
        views = np.column_stack([self.text.logit(text_rows), self.page.logit(page_rows)])
        return 1 / (1 + np.exp(-self.combined.logit(views)))


def co_train(text_rows: np.ndarray, page_rows: np.ndarray, labels: np.ndarray, rounds: int = 4,
             share: float = 0.05) -> QualityModel:
    """Let two classifiers teach each other; labels: 1 good, 0 bad, -1 unknown.

    In every round each view labels the `share` of the unlabelled rows it is
    surest of, good and bad in the proportion of the known labels, for the
    other view to learn from. A fifth of the known labels is kept out of this
    and calibrates the two views and their combination.
    """
    known = np.flatnonzero(labels >= 0)
    held, taught = known[::5], np.setdiff1d(known, known[::5])
    unknown = np.flatnonzero(labels < 0)
    good = labels[taught].mean()
    views = (text_rows, page_rows)
    lessons = [labels.astype(float), labels.astype(float)]  # what each view learns from
    for done in range(rounds + 1):
        models = []
        for rows, lesson in zip(views, lessons):
            use = np.concatenate([taught, unknown[lesson[unknown] >= 0]])
            models.append(Logistic.fit(rows[use], lesson[use]))
        if done == rounds or not len(unknown):
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            open_rows = unknown[lessons[pupil][unknown] < 0]
            order = open_rows[np.argsort(models[teacher].logit(views[teacher][open_rows]), kind="stable")]
            picked = int(len(unknown) * share)
            best = min(round(picked * good), len(order))
            worst = min(picked - best, len(order) - best)
            lessons[pupil][order[len(order) - best:]] = 1
            lessons[pupil][order[:worst]] = 0
    logits = np.column_stack([model.logit(rows[held]) for model, rows in zip(models, views)])
    return QualityModel(*models, Logistic.fit(logits, labels[held].astype(float)))


def _features(rows) -> tuple[np.ndarray, np.ndarray]:
    text = np.array([text_features(text) for text in rows["text"]])
    page = np.array([page_features(*row) for row in zip(rows["source"], rows["lang"], rows["n_chars"])])
    return text, page


def _inputs() -> list[Column]:
    return [F.col("text"), F.col("source"), F.col("lang"), F.col("n_chars").cast("double").alias("n_chars")]


def train_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Co-train the classifier from at most `training_rows` labelled and about as many unlabelled documents.

    Labels with a null doc_id or quality are ignored; of several for one
    document the lowest counts. Returns None unless at least ten usable labels
    of either kind belong to documents.
    """
    known = (labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    total = max(docs.count(), 1)
    picked = F.pmod(F.xxhash64("doc_id", "n_chars"), F.lit(1 << 30)) < int(min(1, training_rows / total) * (1 << 30))
    sample = (docs.select("doc_id", *_inputs()).join(F.broadcast(known), "doc_id", "left")
              .filter(F.col("quality").isNotNull() | picked)
              .select(*["text", "source", "lang", "n_chars"], F.coalesce("quality", F.lit(-1)).alias("quality")))

    def features(batches):
        for rows in batches:
            if len(rows):
                text, page = _features(rows)
                packed = [row.tobytes() for row in np.hstack([text, page]).astype(np.float32)]
                yield pd.DataFrame({"features": packed, "quality": rows["quality"].astype(int)})

    rows = sample.mapInPandas(features, "features binary, quality int").toPandas()
    if min((rows["quality"] == 0).sum(), (rows["quality"] == 1).sum()) < 10:
        return None
    matrix = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(len(rows), -1)
    order = np.lexsort((*matrix.T[:3], rows["quality"]))  # the same rows in any order give the same model
    order = order[np.random.default_rng(5).permutation(len(order))]
    views = np.split(matrix[order], [len(text_features(None))], axis=1)
    return co_train(*views, rows["quality"].to_numpy()[order])


def with_quality(docs: DataFrame, labels: DataFrame, column: str = "quality_score",
                 training_rows: int = TRAINING_ROWS) -> DataFrame:
    """All rows and columns of docs, and the probability that each document is good.

    Needs doc_id, text, source, lang and n_chars; a null in any of them is a
    value like others, and a null text counts as empty. labels has doc_id and
    quality (1 good, 0 bad). With too few labels to learn from every score is
    null. Repeated rows get equal scores. An empty table gives an empty result.
    """
    model = train_quality(docs, labels, training_rows)
    if model is None:
        return docs.withColumn(column, F.lit(None).cast("double"))

    def score(text: pd.Series, source: pd.Series, lang: pd.Series, chars: pd.Series) -> pd.Series:
        rows = {"text": text, "source": source, "lang": lang, "n_chars": chars}
        return pd.Series(model.chance(*_features(rows)) if len(text) else [], dtype="float64")

    return docs.withColumn(column, F.pandas_udf(score, "double")(*_inputs()))
