"""Detect benchmark passages in documents using a positional inverted index.

The index records where each word occurs. A phrase query derives candidate start positions from the
postings of its rarest word. These are intersected with the postings of the second rarest word,
shifted by its offset, and the few remaining candidates with the postings of all other words.
Frequent words are therefore always joined on document and position, never on the word alone.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Its term
is its 64-bit hash. This module uses only native Spark operators.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dotmend.functions.names import ascii_lower
from dotmend.llm.identity import (
    DOCUMENT_KEY,
    document_key,
    with_document_key,
    salted_hash,
)
from dotmend.llm.parcels import choose_partition_bits
from dotmend.llm.runtime import (
    Scratch,
    broadcast_by_row_count,
    keep,
    materialize_to_path,
)
from dotmend.operators.joins import lookup_join

# List characters individually: Java regex uses a lookup table for them, but tests ranges in turn.
_SEPARATORS = (
    "[" + "".join(rf"\x{n:02X}" for n in range(128) if not chr(n).isalnum()) + "]+"
)

# Upper bound on the average text size per index segment. A segment's postings are sorted in memory.
SEGMENT_BYTES = 6 << 20

# Size of the bitmaps used to prefilter postings. Each is broadcast as at most 131,072 rows.
BITMAP_BITS = 1 << 23

_MATCH_COLUMNS = [*DOCUMENT_KEY, "phrase_id", "start"]


@dataclass(frozen=True)
class PositionalIndex:
    """Stored ``postings``, each recording a ``term``, its document and zero-based ``position``.

    Like a search engine index, it is partitioned by document and sorted by term within each file.
    Building it does not shuffle postings, and even the most frequent word is spread over all files.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> "PositionalIndex":
        """Index each ``text`` into a new folder, appending an empty word as an end marker."""
        n_segments = 1 << choose_partition_bits(docs, SEGMENT_BYTES)
        texts = docs.select(*document_key(), "text")
        segments = texts.repartition(n_segments, salted_hash(*DOCUMENT_KEY))
        exploded_words = F.posexplode(_split_padded_words(F.col("text"))).alias(
            "place", "word"
        )
        words = segments.select(*DOCUMENT_KEY, exploded_words)
        postings = words.where("place > 0").select(
            *DOCUMENT_KEY,
            F.expr("place - 1 AS position"),
            _hash_term(F.col("word")).alias("term"),
        )
        # A three-byte prefix sorts in three radix passes and separates nearly all terms in a file.
        sorted_postings = postings.sortWithinPartitions(
            F.shiftrightunsigned("term", 40)
        )
        return cls(materialize_to_path(sorted_postings, folder, "orc"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        """Load an index written by ``build``."""
        return cls(spark.read.orc(folder))

    def lengths(self) -> DataFrame:
        """Return the word count of each document as ``n_words``."""
        end_markers = self.postings.where(F.col("term") == _hash_term(F.lit("")))
        return end_markers.selectExpr(
            *DOCUMENT_KEY, "bigint(position) AS n_words"
        ).distinct()

    def covers(self, docs: DataFrame) -> bool:
        """Return whether every row's current text is indexed. Unindexed rows would appear clean."""
        keys = docs.select(*document_key())
        return lookup_join(keys, self.lengths(), DOCUMENT_KEY, "left_anti").isEmpty()

    def search(self, phrases: DataFrame, scratch: Scratch, slop: int = 0) -> DataFrame:
        """Find all occurrences of the phrases, each given as a unique ``phrase_id`` and ``terms``.

        Args:
            slop: Maximum distance of each term from its expected position, relative to the
                phrase's rarest term. Use 0 for exact matches.

        Returns:
            One row per match with the document key, ``phrase_id``, ``start`` (the phrase start
            implied by the rarest term) and ``positions`` (of the matched words).
        """
        query_terms = scratch.store(self._by_rarity(phrases, scratch))
        rare_index = self._narrow(query_terms.where("rarity <= 2"), "term", scratch)
        rare_index = PositionalIndex(scratch.store(rare_index.postings, "orc"))
        rarest_terms = query_terms.where("rarity = 1").select(
            "phrase_id", "offset", "term"
        )
        anchors = lookup_join(
            rare_index.postings, broadcast_by_row_count(rarest_terms), ["term"], "inner"
        ).select(
            *DOCUMENT_KEY,
            "phrase_id",
            (F.col("position") - F.col("offset")).alias("start"),
            F.array("position").alias("positions"),
        )
        candidates = rare_index._intersect(
            anchors, query_terms.where("rarity = 2"), slop, scratch
        )
        pruned_index = self._narrow(candidates, "text_hash", scratch)._narrow(
            query_terms, "term", scratch
        )
        return pruned_index._intersect(
            candidates, query_terms.where("rarity > 2"), slop, scratch
        )

    def _by_rarity(self, phrases: DataFrame, scratch: Scratch) -> DataFrame:
        """Explode phrases into terms with their ``offset`` and ``rarity`` rank (1 is rarest)."""
        query_terms = phrases.select(
            "phrase_id", F.posexplode("terms").alias("offset", "term")
        )
        term_counts = (
            self._narrow(query_terms, "term", scratch).postings.groupBy("term").count()
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        return lookup_join(query_terms, term_counts, ["term"]).withColumn(
            "rarity", F.row_number().over(rarity_window)
        )

    def _intersect(
        self, matches: DataFrame, query_terms: DataFrame, slop: int, scratch: Scratch
    ) -> DataFrame:
        """Keep partial matches that have their phrase's ``query_terms`` in position, up to slop."""
        terms = F.collect_list(F.struct("offset", "term")).alias("terms")
        required_terms = scratch.store(query_terms.groupBy("phrase_id").agg(terms))
        matches = lookup_join(
            matches, broadcast_by_row_count(required_terms), ["phrase_id"]
        )
        expected_pos = F.col("start") + F.col("offset")
        probes = matches.select(
            *_MATCH_COLUMNS,
            "positions",
            F.size("terms").alias("asked"),
            F.inline("terms"),
        ).withColumn(
            "position", F.explode(F.sequence(expected_pos - slop, expected_pos + slop))
        )

        # Avoid a broadcast: both sides are exploded or filtered, so size estimates are unreliable.
        postings = self.postings.hint("merge")
        term_hits = probes.join(
            postings, ["text_hash", "position", "doc", "term"], "left_semi"
        )
        verified_matches = (
            term_hits.groupBy(*_MATCH_COLUMNS, "positions", "asked")
            .agg(
                F.collect_set("offset").alias("met"),
                F.collect_set("position").alias("at"),
            )
            .where(F.size("met") == F.col("asked"))
            .select(
                *_MATCH_COLUMNS,
                F.array_sort(F.array_union("positions", "at")).alias("positions"),
            )
        )
        passthrough_matches = (
            matches.where(F.col("terms").isNull()).drop("terms").distinct()
        )
        return scratch.store(verified_matches.unionByName(passthrough_matches))

    def _narrow(
        self, df: DataFrame, column: str, scratch: Scratch
    ) -> "PositionalIndex":
        """Filter out most postings that cannot match ``df``, using a fixed-size bitmap.

        Each hash of ``column`` sets one bit. The bitmap is stored as one row per 64-bit word.
        """
        bit = F.pmod(F.hash(column), F.lit(BITMAP_BITS))
        word_idx = F.shiftright(bit, 6)
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        bitmap = scratch.store(
            df.groupBy(word_idx.alias("word")).agg(F.bit_or(mask).alias("bits"))
        )
        is_set = (word_idx == F.col("word")) & (F.col("bits").bitwiseAND(mask) != 0)
        return PositionalIndex(
            self.postings.join(F.broadcast(bitmap), is_set, "left_semi")
        )


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Find all occurrences of benchmark windows. See ``measure_contamination`` for definitions.

    Returns:
        ``doc_id``, ``item_id``, ``item_start`` (the window's word offset in the item), ``start``
        (its offset in the document) and ``positions`` (of the matched document words).
    """
    with Scratch(docs.sparkSession) as scratch:
        _, windows, matches = _search_benchmark_windows(
            docs, benchmark, window, slop, index, scratch
        )
        doc_matches = docs.select("doc_id", *document_key()).join(matches, DOCUMENT_KEY)
        item_matches = lookup_join(doc_matches, windows, ["phrase_id"], "inner")
        return keep(
            item_matches.select("doc_id", "item_id", "item_start", "start", "positions")
        )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Measure how much of each row's ``text`` overlaps with the ``text`` of benchmark items.

    Each item is split into sliding windows of ``window`` words; a shorter item yields one window
    and a blank item yields none. A document word is a hit if it is part of a window match. Null
    text has no words. Every input row gets a result, even if its id is null or duplicated. Items
    that share an ``item_id`` count as one item, and items with a null id produce hits but are not
    listed. Texts are never truncated. Other columns are ignored. An empty benchmark yields no hits.

    Args:
        index: A prebuilt index covering at least these rows. By default a new index is built,
            which accounts for most of the cost.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted) and ``contaminated``.
    """
    with Scratch(docs.sparkSession) as scratch:
        index, windows, matches = _search_benchmark_windows(
            docs, benchmark, window, slop, index, scratch
        )
        hit_positions = matches.select(*DOCUMENT_KEY, F.explode("positions")).distinct()
        hit_counts = hit_positions.groupBy(DOCUMENT_KEY).agg(
            F.count("*").alias("n_hit")
        )
        matched_phrases = matches.select(*DOCUMENT_KEY, "phrase_id").distinct()
        # The item set per document is bounded by the benchmark size, regardless of corpus size.
        items = lookup_join(matched_phrases, windows, ["phrase_id"], "inner").groupBy(
            DOCUMENT_KEY
        )
        items = items.agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        doc_stats = (
            index.lengths()
            .join(hit_counts, DOCUMENT_KEY, "left")
            .join(items, DOCUMENT_KEY, "left")
        )
        return keep(
            lookup_join(
                docs.select("doc_id", *document_key()), doc_stats, DOCUMENT_KEY
            ).select(
                "doc_id",
                "n_words",
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                F.col("n_hit").isNotNull().alias("contaminated"),
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` would flag and return the rest unchanged."""
    with Scratch(docs.sparkSession) as scratch:
        _, _, matches = _search_benchmark_windows(
            docs, benchmark, window, slop, index, scratch
        )
        contaminated_keys = broadcast_by_row_count(
            keep(matches.select(DOCUMENT_KEY).distinct())
        )
    return (
        with_document_key(docs)
        .join(contaminated_keys, DOCUMENT_KEY, "left_anti")
        .select("row.*")
    )


def _search_benchmark_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    slop: int,
    index: PositionalIndex | None,
    scratch: Scratch,
) -> tuple[PositionalIndex, DataFrame, DataFrame]:
    """Return the document index, the benchmark windows and the matches of each distinct window."""
    if window < 1 or slop < 0:
        raise ValueError("the window must be positive, and the slop not negative")
    words = F.array_remove(_split_padded_words(F.col("text")), "")
    items = benchmark.select("item_id", F.transform(words, _hash_term).alias("words"))
    last_start = F.greatest(F.size("words") - window, F.lit(0))
    slices = F.transform(
        F.sequence(F.lit(0), last_start), lambda i: F.slice("words", i + 1, window)
    )
    windows = items.where(F.size("words") > 0).select(
        "item_id", F.posexplode(slices).alias("item_start", "terms")
    )
    distinct_windows = windows.select("terms").distinct()
    phrases = scratch.store(
        distinct_windows.withColumn("phrase_id", F.monotonically_increasing_id())
    )
    if index is None:
        index = PositionalIndex.build(docs, scratch.new_path())
    elif not index.covers(docs):
        raise ValueError("some documents are new or changed since the index was built")
    matches = index.search(phrases, scratch, slop)
    return (
        index,
        lookup_join(windows, phrases, ["terms"], "inner").drop("terms"),
        matches,
    )


def _split_padded_words(text: Column) -> Column:
    """Split text into words, padded with an empty word at each end."""
    return F.split(F.concat_ws(" ", F.lit(""), text, F.lit("")), _SEPARATORS)


def _hash_term(word: Column) -> Column:
    return F.xxhash64(ascii_lower(word))
