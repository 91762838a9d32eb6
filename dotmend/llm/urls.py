"""Match URLs against a large set of allow/block rules using an inverted index.

Each rule is indexed by one literal token that every matching URL must contain, choosing the token
found in the fewest URLs. A join on URL tokens finds the candidate rules, and only their regexes
are evaluated. Cost scales with the number of URLs and is nearly independent of the rule count.

Patterns match against the lowercased host followed by the path. They are anchored at the start of
the host or one of its labels, but not at the end. ``*`` matches any text, and ``^`` matches the
start, the end or any character other than an ASCII letter or digit. So ``example.org/es/`` matches
that directory on the host and its subdomains, and ``*^casino^`` matches that word anywhere.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dotmend.functions.names import ascii_lower
from dotmend.llm.runtime import Scratch, broadcast_by_row_count, keep
from dotmend.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Index key for rules with no complete literal token. It is added to every URL's tokens.
_WILDCARD_TOKEN = ""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text between the first ``://`` and any of ``/?#``, or ''."""
    return ascii_lower(
        F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, 1), F.lit(""))
    )


def extract_path(url: Column) -> Column:
    """Return the URL path without the query string or fragment, or '' if there is none."""
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, 2), F.lit(""))


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, pattern, priority)`` tuples."""
    schema = pa.schema(
        {"verdict": pa.string(), "pattern": pa.string(), "priority": pa.int64()}
    )
    rows = [dict(zip(schema.names, rule)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Assign each row the verdict of the highest-ranked rule that matches its ``url``.

    Rules rank by highest priority, then longest pattern, then block over allow, then pattern
    descending. Rules with a null pattern or verdict are ignored, and a null priority defaults to 0.
    A URL that is null or has no ``://`` gets an empty host and path. Duplicate rows are preserved.

    Returns:
        The input rows with these columns added or replaced: ``host``, ``path``, ``rule`` (the
        matching pattern, or null) and ``verdict`` (the rule's verdict, or ``default``).
    """
    url = F.col("url")
    parsed = pages.select(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        F.struct("*").alias("row"),
    ).withColumn("target", F.concat("host", "path"))
    url_parts = F.split(F.col("target"), "[^A-Za-z0-9]+")
    tokens = F.explode(F.array_union(url_parts, F.array(F.lit(_WILDCARD_TOKEN)))).alias(
        "token"
    )

    rule_index = _index_rules(rules, parsed.select(tokens))
    target_tokens = parsed.select("target").distinct().select("target", tokens)
    candidates = lookup_join(
        target_tokens, broadcast_by_row_count(rule_index), ["token"], "inner"
    )
    rank = F.struct("priority", F.length("pattern"), "verdict", "pattern")
    best_matches = (
        candidates.where("target RLIKE regex")
        .groupBy("target")
        .agg(F.max(rank).alias("best"))
    )

    output_row = (
        F.col("row")
        .withField("host", F.col("host"))
        .withField("path", F.col("path"))
        .withField("rule", F.col("best.pattern"))
        .withField("verdict", F.coalesce("best.verdict", F.lit(default)))
    )
    return (
        lookup_join(parsed, best_matches, ["target"])
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Add each rule's ``regex`` and its rarest ``token``, ranked by URL count, then rule count."""
    pattern = F.col("pattern")
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_separators = F.replace(escaped, F.lit("^"), F.lit(r"(?:\A|\z|\P{Alnum})"))
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"), F.regexp_replace(with_separators, r"\*+", ".*")
    )
    # A leading wildcard allows an unanchored search, which avoids retrying at every host label.
    regex = F.replace(regex, F.lit(r"\A(?:[^/]*\.)?.*"), F.lit(""))
    # Skip tokens next to a wildcard or at the pattern's end: they may match part of a URL token.
    token_regex = F.lit(r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])")
    tokens = F.array_distinct(F.regexp_extract_all(pattern, token_regex, 0))
    tokens = F.when(F.size(tokens) > 0, tokens).otherwise(
        F.array(F.lit(_WILDCARD_TOKEN))
    )

    rule_cols = ["verdict", "pattern", "priority"]
    valid_rules = (
        rules.dropna(subset=["verdict", "pattern"])
        .select(rule_cols)
        .fillna({"priority": 0})
    )
    with Scratch(rules.sparkSession) as scratch:
        rule_tokens = scratch.store(
            valid_rules.distinct().withColumn("token", F.explode(tokens))
        )
        rule_counts = scratch.store(
            rule_tokens.groupBy("token").agg(F.count("*").alias("rules"))
        )
        matched_tokens = lookup_join(
            url_tokens, broadcast_by_row_count(rule_counts), ["token"], "left_semi"
        )
        url_counts = matched_tokens.groupBy("token").agg(F.count("*").alias("urls"))
        token_counts = rule_counts.join(url_counts, "token", "left").fillna({"urls": 0})
        rarest_token = F.min(F.struct("urls", "rules", "token"))["token"].alias("token")
        indexed_rules = (
            lookup_join(rule_tokens, token_counts, ["token"])
            .groupBy(rule_cols)
            .agg(rarest_token)
        )
        return keep(indexed_rules.withColumn("regex", regex))
