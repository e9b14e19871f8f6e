"""Quality classifier trained from positive and unlabelled texts.

Trusted good texts and unlabelled web text, of which an estimated share is
good, give an unbiased estimate of the classification risk. Its part for bad
texts can't be negative in truth, so training never pushes it below zero
(Kiryo et al., 2017). The share is estimated from the texts themselves by the
best-bin method (Garg et al., 2021).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.storage import stored

_SENTENCE_MARKS = re.compile(r"""[.,;:!?'"()\-]""")
FEATURES = (
    "symbols", "upper_case", "digits", "marks", "symbol_words", "words_with_symbols", "repeated_neighbours", "new_words", "word_length",
    "repeated_lines", "words_per_line", "shouted_words", "letters",
)


def text_features(text: str) -> list[float]:
    """Shares that describe a text's form, whatever its language. All are 0 for an empty text."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    chars = sum(map(len, words))
    joined = "".join(words)
    lines = [line for line in text.split("\n") if line.strip()]
    ascii_part = joined.encode("ascii", "ignore")
    letters = len(re.sub(rb"[^A-Za-z]+", b"", ascii_part)) + chars - len(ascii_part)
    upper = sum(map(str.isupper, words))
    digits = len(re.sub(rb"[^0-9]+", b"", ascii_part))
    marks = len(_SENTENCE_MARKS.findall(joined))
    symbols = max(0, chars - letters - digits - marks)
    return [
        symbols / chars,
        len(re.sub(rb"[^A-Z]+", b"", ascii_part)) / chars,
        digits / chars,
        marks / chars,
        sum(1 for w in words if len(w) == 1 and not w.isalnum()) / len(words),
        min(1.0, symbols / len(words)),
        sum(map(eq, words, words[1:])) / len(words),
        min(1.0, len(set(words)) / len(words) ** 0.75),
        min(1.0, chars / len(words) / 20),
        1 - len(set(lines)) / len(lines),
        min(1.0, len(words) / len(lines) / 100),
        upper / len(words),
        letters / chars,
    ]


def document_features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``features`` of every whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["id", "features"])

    return docs.select(id_col, text_col).mapInArrow(compute, f"id {docs.schema[id_col].dataType.simpleString()}, features array<double>")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


class PositiveUnlabelledModel:
    """Logistic model on standardised features, fitted by minimising the non-negative risk."""

    def __init__(self, steps: int = 600, rate: float = 0.05, decay: float = 1e-4):
        self.steps, self.rate, self.decay = steps, rate, decay

    def fit(self, good: np.ndarray, unlabelled: np.ndarray, prior: float | None = None) -> PositiveUnlabelledModel:
        both = np.vstack([good, unlabelled])
        self.mean, self.scale = both.mean(0), both.std(0) + 1e-3
        good, unlabelled = self._inputs(good), self._inputs(unlabelled)
        if prior is None:
            # A plain classifier of good against unlabelled texts orders the texts for the estimate.
            self._descend(good, unlabelled, None)
            prior = best_bin_prior(good @ self.weights, unlabelled @ self.weights)
        self.prior = prior
        self._descend(good, unlabelled, prior)
        return self

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._inputs(features) @ self.weights

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return np.hstack([np.clip((features - self.mean) / self.scale, -8, 8), np.ones((len(features), 1))])

    def _descend(self, good: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> None:
        """Adam on the logistic loss; without a prior, unlabelled texts count as bad ones."""
        self.weights = np.zeros(good.shape[1])
        first, second = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, self.steps + 1):
            on_good, on_unlabelled = good @ self.weights, unlabelled @ self.weights
            as_good = -good.T @ _sigmoid(-on_good) / len(good)
            as_bad = unlabelled.T @ _sigmoid(on_unlabelled) / len(unlabelled)
            if prior is None:
                slope = as_good + as_bad
            else:
                good_as_bad = prior * good.T @ _sigmoid(on_good) / len(good)
                bad_risk = np.logaddexp(0, on_unlabelled).mean() - prior * np.logaddexp(0, on_good).mean()
                # Below zero the bad part is overfitted: step back from it instead.
                slope = prior * as_good + as_bad - good_as_bad if bad_risk >= 0 else good_as_bad - as_bad
            slope = slope + self.decay * self.weights
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            self.weights = self.weights - self.rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)


def best_bin_prior(good: np.ndarray, unlabelled: np.ndarray, confidence: float = 0.1) -> float:
    """Estimate the share of good texts among unlabelled ones from both groups' scores.

    Above any score, unlabelled texts are at least as frequent as the good ones
    among them. The score at which this bound, with its error, is lowest gives
    the share.
    """
    cuts = np.quantile(good, np.linspace(0, 0.95, 96))
    above_good = np.array([(good >= c).mean() for c in cuts])
    above_all = np.array([(unlabelled >= c).mean() for c in cuts])
    error = np.sqrt(np.log(4 / confidence) / 2) * (1 / np.sqrt(len(good)) + 1 / np.sqrt(len(unlabelled)))
    best = np.argmin((above_all + error) / above_good)
    return float(np.clip(above_all[best] / above_good[best], 0.05, 0.98))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    cut: float = 0.7,
    most_training_rows: int = 40_000,
) -> DataFrame:
    """Score every whole text; 1 is likeliest to be good.

    A quarter of the ids, those with crc32 of the id as text leaving 2 when
    divided by 4, is held out: none of their labels are learned. Positives are
    other rows labelled 1, unlabelled texts those without a label; where nearly
    all rows have one, all their texts serve as unlabelled ones. At most
    ``most_training_rows`` of each are used, chosen by a hash of the id; all
    texts are scored.

    Returns one row per input row: ``id_col``, ``held_out``, ``score`` and
    ``predicted`` (1 from ``cut`` on). Null texts count as empty and are scored
    as such. Null labels count as none. Without positives nothing can be learned:
    every score is 0.5 and ``predicted`` is null. An empty table gives no rows;
    other columns are ignored.
    """
    features = stored(document_features(docs, id_col, text_col))
    held_out = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    known = labels.select(F.col(id_col).alias("labelled"), F.col(label_col).alias("label")).where("label is not null")
    learnable = features.where(~held_out).join(known, F.col("id") == F.col("labelled"), "left")

    def sample(rows: DataFrame) -> np.ndarray:
        chosen = rows.select("features", F.xxhash64("id").alias("draw"), "id").orderBy("draw", "id").limit(most_training_rows)
        return np.array([row["features"] for row in chosen.select("features").collect()]).reshape(-1, len(FEATURES))

    good, unlabelled = sample(learnable.where("label = 1")), sample(learnable.where("label is null"))
    if 10 * len(unlabelled) < len(good):
        unlabelled = sample(learnable)
    score, predicted = F.lit(0.5), F.lit(None).cast("int")
    if len(good) and len(unlabelled):
        model = PositiveUnlabelledModel().fit(good, unlabelled)
        scaled = [
            F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (F.col("features")[i] - float(m)) / float(s))) * float(w)
            for i, (m, s, w) in enumerate(zip(model.mean, model.scale, model.weights, strict=False))
        ]
        score = 1 / (1 + F.exp(-(sum(scaled) + float(model.weights[-1]))))
        predicted = (F.col("score") >= cut).cast("int")
    scored = features.select(F.col("id").alias(id_col), held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", predicted)
