"""A file-type classifier trained with count aggregations and applied with joins.

The model is a table of rules, so it needs no bound on the number of labels or formats. A file's
*stem*, its first four bytes, predicts the majority label among the examples with that stem; an
unseen stem falls back to its longest prefix with sufficient support. Container formats share a
stem (every office document is a ZIP file), so a stem with mixed labels also uses the single most
discriminative byte at any later position in the content.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotmend.learning.examples import majority_vote
from dotmend.operators.joins import lookup_join
from dotmend.operators.keyed import latest_per_key
from dotmend.sources.scratch import materialize

STEM_BYTES = 4

# Minimum number of examples required for a shorter-prefix rule or a byte rule.
MIN_SUPPORT = 10

# A stem is impure if its majority label covers less than this fraction of its examples.
PURITY_THRESHOLD = 0.9

# Margin, in standard deviations, that a byte rule's label must exceed to override the stem's label.
MIN_MARGIN = 3


def train(examples: DataFrame) -> DataFrame:
    """Learn classification rules from examples with ``head`` and ``label`` columns.

    Each rule has a ``prefix``, a ``predicted`` label and a ``confidence``. Byte rules also have
    the 1-based ``position`` and hex ``value`` of the discriminative byte.
    """
    examples = examples.select("head", "label", _extract_stem().alias("stem"))
    votes = (
        examples.groupBy("stem", "label")
        .count()
        .withColumn("prefix", _explode_prefixes())
        .groupBy("prefix", "label")
        .agg(F.sum("count").alias("n"))
    )
    is_stem = F.length("prefix") == 2 * STEM_BYTES
    has_support = F.col("n_examples") >= MIN_SUPPORT
    is_usable = is_stem | has_support | (F.col("prefix") == "")
    prefix_rules = materialize(majority_vote(votes, ["prefix"]).where(is_usable))

    is_impure = F.col("n_agree") < PURITY_THRESHOLD * F.col("n_examples")
    impure_stems = prefix_rules.where(is_stem & has_support & is_impure)
    impure_stems = impure_stems.select(
        F.col("prefix").alias("stem"), F.col("label").alias("usual")
    )
    byte_rules = _find_discriminative_bytes(
        lookup_join(examples, impure_stems, ["stem"], "inner")
    )
    byte_rules = byte_rules.withColumnRenamed("stem", "prefix")
    rules = prefix_rules.unionByName(byte_rules, allowMissingColumns=True)
    # Laplace smoothing prevents overconfidence in rules with few examples.
    confidence = (F.col("n_agree") + 1) / (F.col("n_examples") + 2)
    return rules.select(
        "prefix",
        "position",
        "value",
        F.col("label").alias("predicted"),
        confidence.alias("confidence"),
    )


def _find_discriminative_bytes(examples: DataFrame) -> DataFrame:
    """Return each stem's vote counts at the byte position that corrects the most errors, if any."""
    group_keys = ["stem", "position", "value"]
    past_end = F.greatest(F.octet_length("head"), F.lit(STEM_BYTES)) + 1
    positions = F.explode(F.sequence(F.lit(STEM_BYTES + 1), past_end))
    votes = (
        examples.groupBy("stem", "usual", "head", "label")
        .count()
        .withColumn("position", positions)
        .withColumn("value", _byte_at_position())
        .groupBy(*group_keys, "usual", "label")
        .agg(F.sum("count").alias("n"))
    )
    stem_label_votes = F.sum(
        F.when(F.col("label") == F.col("usual"), F.col("n")).otherwise(0)
    )
    margin = F.col("n_agree") - F.col("n_usual")
    std = F.sqrt(F.col("n_agree") + F.col("n_usual"))
    candidates = majority_vote(
        votes, group_keys, stem_label_votes.alias("n_usual")
    ).where(
        (F.col("n_examples") >= MIN_SUPPORT)
        & ((margin == 0) | (margin > MIN_MARGIN * std))
    )
    # The collected list is bounded: at most one entry per byte value, plus one for end of file.
    counts = F.collect_list(F.struct("value", "label", "n_examples", "n_agree")).alias(
        "tallies"
    )
    gains = candidates.groupBy("stem", "position").agg(
        F.sum(margin).alias("gain"), counts
    )
    best_positions = latest_per_key(
        gains.where(F.col("gain") > 0), ["stem"], ["gain", "position"]
    )
    return best_positions.select("stem", "position", F.inline("tallies"))


def predict(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``confidence`` based on ``head``; null only if ``rules`` is empty."""
    prediction = F.struct("predicted", "confidence")
    prefix_rules = rules.where(F.col("position").isNull()).select(
        "prefix", prediction.alias("by_stem")
    )
    byte_rules = rules.where(F.col("position").isNotNull()).withColumnRenamed(
        "prefix", "stem"
    )

    with_stem = rows.withColumn("stem", _extract_stem())
    prefixes = (
        with_stem.select("stem").distinct().withColumn("prefix", _explode_prefixes())
    )
    stems = latest_per_key(
        lookup_join(prefixes, prefix_rules, ["prefix"], "inner"), ["stem"], ["prefix"]
    )
    stems = materialize(
        stems.join(byte_rules.select("stem", "position").distinct(), "stem", "left")
    )

    scored = lookup_join(with_stem, stems, ["stem"]).withColumn(
        "value", _byte_at_position()
    )
    byte_lookup = byte_rules.select("stem", "value", prediction.alias("by_byte"))
    scored = lookup_join(scored, byte_lookup, ["stem", "value"])
    scored = scored.withColumn("verdict", F.coalesce("by_byte", "by_stem"))
    return scored.select(*rows.columns, "verdict.*")


def accuracy_by_label(predictions: DataFrame) -> DataFrame:
    """Compute the file count, number of correct predictions and accuracy for each label."""
    correct_count = F.count_if(F.col("predicted") == F.col("label"))
    return (
        predictions.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count("*").alias("n_files"), correct_count.alias("n_right"))
        .withColumn("accuracy", F.col("n_right") / F.col("n_files"))
    )


def _extract_stem() -> Column:
    # Pad with dashes so that a short file's missing bytes are not mistaken for zero bytes.
    return F.rpad(F.hex(F.substring("head", 1, STEM_BYTES)), 2 * STEM_BYTES, "-")


def _explode_prefixes() -> Column:
    return F.explode(
        F.array(*(F.substring("stem", 1, 2 * n) for n in range(STEM_BYTES + 1)))
    )


def _byte_at_position() -> Column:
    return F.hex(F.substring("head", F.col("position"), 1))
