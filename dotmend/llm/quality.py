"""Supervised text quality scoring from subword embeddings."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotmend.llm.subwords import (
    Classifier,
    FeatureConfig,
    TrainingConfig,
    draw_sample,
    fit,
)
from dotmend.sources.paths import Folder

# All caps, stray symbols and repeated words indicate low quality, so keep case and word bigrams.
FEATURES = FeatureConfig(longest=3, word_pairs=True)

_MODEL_FILE = "quality.npz"


@dataclass(frozen=True)
class QualityModel:
    """A binary text quality classifier.

    Attributes:
        offset: Added to the log odds to correct for class balancing in the training sample.
    """

    classifier: Classifier
    offset: float

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``. Raises ``FileExistsError`` if it already contains one."""
        self.classifier.save(Folder(spark, folder), _MODEL_FILE, offset=self.offset)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        """Load a saved model from ``folder``."""
        classifier, metadata = Classifier.load(Folder(spark, folder), _MODEL_FILE)
        return cls(classifier, metadata["offset"])

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row using only its full ``text``. Null text is treated as empty.

        Returns:
            The input rows with ``score`` (the probability of good quality) and ``predicted`` (1 if
            the score is at least 0.5, otherwise 0) added or replaced.
        """
        prior = [0, self.offset]
        probs = self.classifier.probabilities(
            docs.sparkSession, F.col("text"), lambda logits, n_words: logits + prior
        )
        scored_df = docs.withColumn("score", probs[1])
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train(
    labelled_df: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on a bounded sample of rows whose ``quality`` is 0 (poor) or 1 (good).

    Other rows are ignored, and features come only from ``text``. The same text may appear with both
    labels. With no examples, every text scores 0.5; with a single class, it is always predicted.
    """
    valid_df = labelled_df.where(F.col("quality").isin(0, 1))
    sample = draw_sample(
        valid_df.selectExpr("int(quality) AS label", "text"), FEATURES, training
    )
    examples = [
        replace(example, label=sample.labels[example.label])
        for example in sample.examples
    ]
    classifier = fit(examples, 2, FEATURES, training)
    if len(sample.labels) < 2:
        return QualityModel(classifier, 0.0)
    n_positive = sum(example.label for example in examples)
    offset = math.log(
        sample.counts[1] / sample.counts[0] * (len(examples) - n_positive) / n_positive
    )
    return QualityModel(classifier, offset)
