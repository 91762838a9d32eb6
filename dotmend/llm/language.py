"""Language identification from subword embeddings, with calibrated rejection."""

from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dotmend.llm.subwords import (
    Classifier,
    Example,
    FeatureConfig,
    TrainingConfig,
    draw_sample,
    fit,
    softmax,
)
from dotmend.sources.paths import Folder

UNDETERMINED = "und"

FEATURES = FeatureConfig(longest=4, lower=True)

# Hold out every Nth example of each language for calibration.
CALIBRATE_EVERY = 5

# Never accept a language that is less likely than all others combined.
MIN_THRESHOLD = 0.5

_MODEL_FILE = "language.npz"


@dataclass(frozen=True)
class Calibration:
    """Logit scaling parameters and the minimum probability for accepting a prediction.

    Mean-pooled embeddings do not reflect text length, so the logits of a text with ``n`` words are
    multiplied by ``sharpness * n / (n + half_words)``.
    """

    sharpness: float = 1.0
    half_words: float = 1.0
    threshold: float = MIN_THRESHOLD

    def scale(self, logits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return calibrated logits for texts with the given word counts."""
        return logits * self.sharpness * n_words / (n_words + self.half_words)


@dataclass(frozen=True)
class LanguageModel:
    """A calibrated classifier over the ``languages`` seen in training."""

    languages: list[str]
    classifier: Classifier
    calibration: Calibration

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``. Raises ``FileExistsError`` if it already contains one."""
        metadata = {
            "languages": self.languages,
            "calibration": asdict(self.calibration),
        }
        self.classifier.save(Folder(spark, folder), _MODEL_FILE, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a saved model from ``folder``."""
        classifier, metadata = Classifier.load(Folder(spark, folder), _MODEL_FILE)
        return cls(
            metadata["languages"], classifier, Calibration(**metadata["calibration"])
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language using only its full ``text``.

        Ties are broken alphabetically. Text that is null or has no letters is labelled ``und``,
        scores 0 and is rejected. The same applies to all text if the model has no languages.

        Returns:
            The input rows with ``lang_pred``, ``score`` (its calibrated probability) and
            ``rejected`` (whether the score is below the threshold) added or replaced.
        """
        prediction = self._verdict(docs)
        scored_df = docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )
        return scored_df.withColumn(
            "rejected", F.col("score") < self.calibration.threshold
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``identify`` would accept, leaving their columns unchanged."""
        return docs.where(self._verdict(docs)["score"] >= self.calibration.threshold)

    def _verdict(self, docs: DataFrame) -> dict[str, Column]:
        if not self.languages:
            return {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        text = F.col("text")
        probs = self.classifier.probabilities(
            docs.sparkSession, text, self.calibration.scale
        )
        max_prob = F.array_max(probs)
        language = F.element_at(
            F.lit(self.languages), F.array_position(probs, max_prob).cast("int")
        )
        return {
            "lang_pred": F.when(_has_letter(), language).otherwise(UNDETERMINED),
            "score": F.when(_has_letter(), max_prob).otherwise(0.0),
        }


def train(
    labelled_df: DataFrame,
    precision: float = 0.99,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train on a bounded sample of rows with a ``lang`` label and at least one letter in ``text``.

    Args:
        precision: Target precision of accepted predictions. See ``calibrate``.
    """
    valid_df = labelled_df.where(_has_letter()).select(
        F.col("lang").alias("label"), "text"
    )
    sample = draw_sample(valid_df, FEATURES, training)
    train_examples = []
    held_out = []
    label_counts = np.zeros(len(sample.labels), int)
    for example in sample.examples:
        label_counts[example.label] += 1
        (
            train_examples
            if label_counts[example.label] % CALIBRATE_EVERY
            else held_out
        ).append(example)
    classifier = fit(train_examples, len(sample.labels), FEATURES, training)
    return LanguageModel(
        sample.labels, classifier, calibrate(classifier, held_out, precision)
    )


def calibrate(
    classifier: Classifier, held_out: list[Example], precision: float
) -> Calibration:
    """Fit the logit scaling on held-out examples, then select the acceptance threshold.

    Uses the lowest threshold at which the accepted examples reach the target precision. It is capped
    at ``precision`` so that label noise cannot cause confident predictions to be rejected.
    """
    if not held_out:
        return Calibration()
    logits = np.array(
        [classifier.logits_of(example) for example in held_out], np.float64
    )
    n_words = np.array([[example.n_words] for example in held_out])
    labels = np.array([example.label for example in held_out])
    # Smooth the targets as in Platt scaling. Otherwise, sharpness has no finite optimum when every
    # example is classified correctly.
    targets = (np.eye(logits.shape[1])[labels] * len(labels) + 1) / (
        len(labels) + logits.shape[1]
    )

    def cross_entropy(candidate: Calibration) -> float:
        return -np.sum(
            targets * np.log(softmax(candidate.scale(logits, n_words)) + 1e-300)
        )

    grid = product(
        np.geomspace(0.25, 16, 25).tolist(), np.geomspace(0.125, 64, 10).tolist()
    )
    scaling = min((Calibration(*params) for params in grid), key=cross_entropy)
    scores = softmax(scaling.scale(logits, n_words)).max(axis=1)
    is_correct = logits.argmax(axis=1) == labels
    for threshold in np.linspace(
        MIN_THRESHOLD, max(precision, MIN_THRESHOLD), 50
    ).tolist():
        if np.sum(is_correct[scores >= threshold]) >= precision * np.sum(
            scores >= threshold
        ):
            break
    return Calibration(scaling.sharpness, scaling.half_words, threshold)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")
