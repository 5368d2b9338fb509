"""Grade the severity of toxic language with a cumulative-link (ordinal logistic) regression.

A text's score is the weighted sum of its features: which words it uses, and
which word beginnings (so that inflected forms share what is learned).  Ordered
thresholds cut that one score into grades, so all grades share the weights:

    P(grade >= k) = logistic(score - threshold_k)

The result is the expected grade, from 0 (clean) to the highest.

Labels that only say yes or no are spread over grades first: toxic texts are
ranked by how densely they use words that clean texts almost never use.

The model is fitted on at most ``SAMPLE`` labelled texts (those with the
smallest hashes) and has at most ``FEATURES`` features, so it has a fixed size
whatever the corpus holds.  Every text is graded in whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeline.llm.batches import bound_batches

SAMPLE = 4_000
FEATURES = 20_000
#: Features in fewer texts of the sample are left out.
MIN_TEXTS = 3
#: Least chi-square of a feature; 15 is passed by chance about once in ten thousand times.
EVIDENCE = 15.0
GRADES = 4
BEGINNING = 4
#: Texts of this expected grade or more count as toxic.
TOXIC = 0.5
#: Strength of the pull of weights towards 0, and steps of the fit.
PENALTY, STEPS, RATE = 1e-4, 200, 0.1


def features(text: str) -> set[bytes]:
    """The distinct lower-case words of a text without punctuation around them, and their beginnings."""
    words = {w.strip(b".,;:!?\"'()[]|") for w in set(text.lower().encode("utf-8", "replace").split())}
    return words | {b"^" + w[:BEGINNING] for w in words if len(w) > BEGINNING}


def logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def spread_grades(found: list[set[bytes]], toxic: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Grade 0 for clean texts, 1 and up for toxic ones by the share of their features that clean texts hardly have."""
    seen = [Counter(f for own, t in zip(found, toxic) if t == kind for f in own) for kind in (0, 1)]
    size = [max(int((toxic == kind).sum()), 1) for kind in (0, 1)]
    marked = {f for f, n in seen[1].items() if n >= MIN_TEXTS and n / size[1] > 20 * (seen[0][f] + 0.5) / size[0]}
    grade = np.zeros(len(found), np.int64)
    at = np.flatnonzero(toxic == 1)
    density = np.array([len(found[i] & marked) / max(len(found[i]), 1) for i in at])
    order = np.argsort(density, kind="stable")
    grade[at[order]] = 1 + np.arange(at.size) * (grades - 1) // max(at.size, 1)
    return grade


class SeverityModel:
    """Weights per feature and ordered thresholds."""

    def __init__(self, texts: list[str], grades: np.ndarray | None = None, toxic: np.ndarray | None = None):
        found = [features(t) for t in texts]
        grades = spread_grades(found, toxic) if grades is None else grades
        counts = Counter(f for own in found for f in own)
        # Features that go with grades above 0, or with grade 0, more than chance explains (chi-square).
        above = Counter(f for own, g in zip(found, grades) if g > 0 for f in own)
        share = float((grades > 0).mean()) if len(texts) else 0.0
        spread = max(share * (1 - share), 1e-9)
        told = {f: (above[f] - n * share) ** 2 / (n * spread) for f, n in counts.items() if n >= MIN_TEXTS}
        names = sorted((f for f, x in told.items() if x >= EVIDENCE), key=lambda f: (-told[f], f))[:FEATURES]
        number = {f: i for i, f in enumerate(names)}
        rows = np.array([r for r, own in enumerate(found) for f in own if f in number], np.int64)
        columns = np.array([number[f] for own in found for f in own if f in number], np.int64)
        self.grades = int(grades.max()) if len(texts) else 0
        weights, self.thresholds = fit(rows, columns, grades, len(names), self.grades)
        self.weights = dict(zip(names, weights.tolist()))

    def severity(self, text: str) -> float:
        """The expected grade of a text."""
        score = sum(map(self.weights.get, features(text) & self.weights.keys()))
        return float(logistic(score - self.thresholds).sum())


def fit(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, size: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the likelihood of the grades, by Adam over all rows.

    Thresholds are a first one and positive gaps, so they stay in order.
    """
    if not top:
        return np.zeros(size), np.zeros(0)
    texts = grades.size
    parameters = np.concatenate([np.zeros(size), [2.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        weights, first, gaps = parameters[:size], parameters[size], np.exp(parameters[size + 1 :])
        cuts = np.concatenate([[-np.inf], first + np.append(0, np.cumsum(gaps)), [np.inf]])
        score = np.bincount(rows, weights[columns], texts)
        lower, upper = logistic(score - cuts[grades]), logistic(score - cuts[grades + 1])
        chance = np.maximum(lower - upper, 1e-12)
        from_lower, from_upper = lower * (1 - lower) / chance, upper * (1 - upper) / chance
        pull = (from_lower - from_upper) / texts
        of_cut = np.bincount(grades, -from_lower, top + 2) / texts
        of_cut += np.bincount(grades + 1, from_upper, top + 2) / texts
        later = np.cumsum(of_cut[1 : top + 1][::-1])[::-1]
        gradient = np.concatenate(
            [np.bincount(columns, pull[rows], size) - PENALTY * weights, [later[0]], later[1:] * gaps]
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        parameters += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return parameters[:size], parameters[size] + np.append(0, np.cumsum(np.exp(parameters[size + 1 :])))


def fit_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SeverityModel:
    """A model from the labelled texts (``labels``: id, ``toxic`` 0 or 1); null labels and texts don't count.

    The sample holds as many toxic as clean texts where there are enough.
    """
    chosen, texts = [], docs.select(F.col(id_col).alias("__doc"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    known = labels.select(F.col(id_col).alias("__id"), "toxic").where(F.col("toxic").isin(0, 1)).distinct()
    for toxic in (0, 1):
        sample = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("__id"), "__id").limit(SAMPLE // 2)
        rows = texts.join(F.broadcast(sample), F.col("__doc") == F.col("__id"))
        # One text for each id, so that an id with very many rows doesn't outgrow the sample.
        chosen += rows.groupBy("__id", "toxic").agg(F.max("text").alias("text")).orderBy("__id").collect()
    return SeverityModel([r.text for r in chosen], toxic=np.array([r.toxic for r in chosen], np.int64))


def grade_texts(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``severity``, the expected grade; null texts count as empty.

    A column already named ``severity`` is replaced.
    """
    sent = bound_batches(docs.sparkSession).sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def severity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(sent.value.severity).astype("float64")

    return docs.withColumn("severity", severity(F.coalesce(text_col, F.lit(""))))
