"""Exact substring deduplication with Aho-Corasick automata.

A window is a fixed number of consecutive words. The corpus is partitioned into shards, and then:

1. Windows are counted by hash across all shards.
2. The first occurrence in the corpus is found for each duplicate window.
3. Consecutive windows that always occur together within a shard are chained into a passage, whose
   text is fetched from that first occurrence.
4. Each shard compiles its passages into automata and scans all its documents with them. Every
   occurrence but the first is removed.

A document is matched only against its own shard's automata, so the work is linear rather than
quadratic in the corpus size. Hashes only generate candidate passages: a word is removed only where
an automaton has matched the text.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dotmend.llm.arrays import (
    GroupIndex,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    find_runs,
    segment_sums,
)
from dotmend.llm.identity import doc_id_nulls_last
from dotmend.llm.parcels import ADDRESS_COLUMN, RecordCodec, hash_to_partition
from dotmend.llm.runtime import Scratch
from dotmend.llm.shards import SHARD_BYTES, Shards, lookup_corpus_counts
from dotmend.llm.words import SPACE, Words, iter_slices, window_hashes
from dotmend.operators.joins import lookup_join

# Bytes of passage text per automaton. The automaton takes about 70 times as much memory.
AUTOMATON_BYTES = 1 << 20

# An automaton is freed recursively, so its depth must be bounded. Longer passages are split, and
# longer words are replaced by their digests for matching.
_PASSAGE_WINDOWS = 400
_MAX_WORD_BYTES = 100
_LONG_WORD = re.compile(rb"(?<= )[^ ]{%d,}" % (_MAX_WORD_BYTES + 1))

# The first occurrence of a window within a shard. ``place`` is its word offset in the shard.
_OCCURRENCE_CODEC = RecordCodec(
    hash=np.uint64,
    doc=np.int64,
    start=np.int32,
    shard=np.int32,
    place=np.int32,
    chained=np.bool_,
    repeated=np.bool_,
)
_ORIGIN_CODEC = RecordCodec(
    place=np.int32, chained=np.bool_, shard=np.int32, origin=np.int32
)
_PASSAGE_KEY = [ADDRESS_COLUMN, "origin", "n_words"]
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,length:long>>"


def deduplicate_substrings(
    docs: DataFrame, window: int = 20, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier one.

    Occurrences are ordered by document id, nulls last, and then by word offset. Duplicate rows tie,
    so they get the same result. Words are compared exactly, ignoring the whitespace between them,
    and all windows are evaluated against the original input. A text with nothing to remove, such
    as a null, empty or short one, is unchanged; otherwise each word is removed together with its
    trailing whitespace.

    Returns:
        The rows of ``docs`` with the deduplicated ``text``, plus ``n_words`` (before removal),
        ``n_removed`` and ``removed`` (zero-based word spans). Existing columns with these names
        are overwritten.
    """
    if window < 2:
        raise ValueError(f"a window needs at least two words, not {window}")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_cols = [
        _quote_identifier(name) for name in docs.drop(*result_schema.names).columns
    ]
    input_df = docs.select(
        doc_id_nulls_last().alias("doc_id"),
        "text",
        F.struct(*passthrough_cols).alias("others"),
    )
    app_scratch = Scratch(docs.sparkSession)
    shards = Shards(input_df, app_scratch, shard_bytes)
    with Scratch(docs.sparkSession) as scratch:
        passages = app_scratch.store(_find_duplicate_passages(shards, window, scratch))
    schema = StructType([input_df.schema["others"], *result_schema]).toNullable()
    deduplicated = shards.apply(passages, _deduplicate_shard, schema).select(
        "others.*", *result_schema.names
    )
    output_cols = docs.withColumns(
        {name: F.lit(None) for name in result_schema.names}
    ).columns
    return deduplicated.select(*map(_quote_identifier, output_cols))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _find_duplicate_passages(
    shards: Shards, window: int, scratch: Scratch
) -> DataFrame:
    """Find each shard's candidate passages, with the document and offset where each first occurs."""
    counts = scratch.store(
        shards.count(lambda texts: _hash_windows(Words(texts), window)[1])
    )
    emit_windows = partial(_emit_duplicate_windows, window=window, bits=shards.bits)
    occurrences = shards.apply(counts, emit_windows, _OCCURRENCE_CODEC.schema)
    origins = occurrences.groupBy(ADDRESS_COLUMN).applyInArrow(
        _find_first_occurrences, _ORIGIN_CODEC.schema
    )

    def chain_windows(parcels: pa.Table) -> pa.Table:
        return _chain_windows(parcels, window)

    key_ddl = ", ".join(f"{name} long" for name in _PASSAGE_KEY)
    requests = origins.groupBy(ADDRESS_COLUMN).applyInArrow(
        chain_windows, f"{key_ddl}, seeker long"
    )
    requests = scratch.store(requests)
    # Extract each passage once, even if all shards request it, and fan it out with a join whose
    # skewed partitions can be split.
    passages = shards.apply(
        requests.select(_PASSAGE_KEY).distinct(),
        _extract_passages,
        f"{key_ddl}, doc long, start long, passage binary",
    )
    return lookup_join(requests, passages.hint("merge"), _PASSAGE_KEY, "inner").select(
        F.col("seeker").alias(ADDRESS_COLUMN), "doc", "start", "n_words", "passage"
    )


def _hash_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word offset and the hash of each window."""
    offsets = concat_ranges(words.bounds[:-1], words.window_counts(window))
    return offsets, window_hashes(words.hashes(), window)[offsets]


def _locate_words(
    docs: pa.Table, words: Words, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map word offsets in a shard to document ids and word offsets within those documents."""
    doc_idx = words.text_of(places)
    return docs["doc_id"].to_numpy()[doc_idx], places - words.bounds[doc_idx]


def _earliest_per_group(
    groups: GroupIndex, doc: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return the index of each group's first member, ordered by document id and then start."""
    group_ids = groups.numbers()
    in_first_doc = doc == groups.reduce(doc, np.minimum)[group_ids]
    start = np.where(in_first_doc, start, np.iinfo(np.int32).max)
    min_indices = np.flatnonzero(start == groups.reduce(start, np.minimum)[group_ids])
    earliest = np.empty(len(groups.keys), np.int64)
    earliest[group_ids[min_indices]] = min_indices
    return earliest


def _emit_duplicate_windows(
    shard: int, docs: pa.Table, counted: pa.Table, window: int, bits: int
) -> pa.Table:
    """Emit one record per distinct window in the shard that is duplicated in the corpus.

    A window is chained if it and the window one word earlier only occur together in the shard.
    """
    words = Words(docs["text"])
    offsets, hashes = _hash_windows(words, window)
    is_duplicate = lookup_corpus_counts(hashes, counted, bits) > 1
    offsets = offsets[is_duplicate]
    groups = GroupIndex(hashes[is_duplicate])
    doc, start = _locate_words(docs, words, offsets)
    first = _earliest_per_group(groups, doc, start)

    is_consecutive = np.diff(offsets, prepend=-2) == 1
    prev_group = np.where(is_consecutive, np.roll(groups.numbers(), 1), -1)
    min_prev = groups.reduce(prev_group, np.minimum)
    max_prev = groups.reduce(prev_group, np.maximum)
    return _OCCURRENCE_CODEC.pack(
        hash_to_partition(groups.keys, bits),
        hash=groups.keys,
        doc=doc[first],
        start=start[first],
        shard=shard,
        place=offsets[first],
        chained=(min_prev == max_prev)
        & (min_prev >= 0)
        & (groups.sizes[min_prev] == groups.sizes),
        repeated=groups.sizes > 1,
    )


def _find_first_occurrences(parcels: pa.Table) -> pa.Table:
    """Send the location of each window's first occurrence to every shard that has a later one."""
    occurrences = _OCCURRENCE_CODEC.unpack(parcels)
    groups = GroupIndex(occurrences.hash)
    origin = _earliest_per_group(groups, occurrences.doc, occurrences.start)[
        groups.numbers()
    ]
    has_later = occurrences.repeated | (origin != np.arange(len(origin)))
    return _ORIGIN_CODEC.pack(
        occurrences.shard[has_later],
        place=occurrences.place[has_later],
        chained=occurrences.chained[has_later],
        shard=occurrences.shard[origin[has_later]],
        origin=occurrences.place[origin[has_later]],
    )


def _chain_windows(parcels: pa.Table, window: int) -> pa.Table:
    """Merge a shard's chained windows into passages where their origins are also consecutive."""
    records = _ORIGIN_CODEC.unpack(parcels)
    order = np.argsort(records.place)
    offset = records.place[order]
    shard = records.shard[order]
    origin = records.origin[order]
    idx = np.arange(len(order))
    is_start = (
        ~records.chained[order]
        | run_start_mask(offset - idx)
        | run_start_mask(origin - idx)
        | run_start_mask(shard)
    )
    starts, lengths = find_runs(
        concat_ranges(0, find_runs(is_start)[1]) % _PASSAGE_WINDOWS == 0
    )
    return pa.table(
        {
            ADDRESS_COLUMN: shard[starts].astype(np.int64),
            "origin": origin[starts].astype(np.int64),
            "n_words": lengths + window - 1,
            "seeker": np.full(len(starts), parcels[ADDRESS_COLUMN][0].as_py()),
        }
    )


def _build_search_text(words: Words) -> tuple[bytes, np.ndarray]:
    """Return the normalized text to match and the byte offset of the space before each word."""
    text = words.spaced()
    if np.any(words.ends - words.starts > _MAX_WORD_BYTES):
        text = _LONG_WORD.sub(lambda match: b"\t" + _digest(match[0]), text)
    return text, np.flatnonzero(np.frombuffer(text, np.uint8) == SPACE)


def _digest(word: bytes) -> bytes:
    return hashlib.sha256(word).hexdigest().encode()


def _extract_passages(shard: int, docs: pa.Table, wanted: pa.Table) -> pa.Table:
    words = Words(docs["text"])
    text, spaces = _build_search_text(words)
    origin = wanted["origin"].to_numpy()
    n_words = wanted["n_words"].to_numpy()
    doc, start = _locate_words(docs, words, origin)
    passages = [
        text[a : b + 1] for a, b in zip(spaces[origin], spaces[origin + n_words])
    ]
    passage_cols = {
        "doc": doc,
        "start": start,
        "passage": pa.array(passages, pa.binary()),
    }
    return pa.table({name: wanted[name] for name in _PASSAGE_KEY} | passage_cols)


def _match_passages(
    words: Words, passages: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the passage indices and exclusive end word offsets of each automaton's matches."""
    text, spaces = _build_search_text(words)
    # Latin-1 maps each byte to one character, so match positions are byte offsets.
    text = text.decode("latin-1")
    for batch in iter_slices(passages["passage"], AUTOMATON_BYTES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_idx, passage in enumerate(
            passages["passage"][batch].to_pylist(), batch.start
        ):
            automaton.add_word(passage.decode("latin-1"), passage_idx)
        automaton.make_automaton()
        matches = np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64)
        yield matches[1::2], np.searchsorted(spaces, matches[::2])


def _deduplicate_shard(shard: int, docs: pa.Table, passages: pa.Table) -> pa.Table:
    words = Words(docs["text"])
    first_doc, first_start, n_words = (
        passages[c].to_numpy() for c in ("doc", "start", "n_words")
    )
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    for passage, end in _match_passages(words, passages):
        begin = end - n_words[passage]
        doc, start = _locate_words(docs, words, begin)
        same_doc = doc == first_doc[passage]
        is_duplicate = np.where(
            same_doc, start > first_start[passage], doc > first_doc[passage]
        )
        is_duplicate &= words.text_of(begin) == words.text_of(end - 1)
        np.add.at(coverage_deltas, begin[is_duplicate], 1)
        np.add.at(coverage_deltas, end[is_duplicate], -1)
    return _remove_words(docs, words, np.cumsum(coverage_deltas[:-1]) > 0)


def _remove_words(docs: pa.Table, words: Words, removed: np.ndarray) -> pa.Table:
    offsets = np.flatnonzero(removed)
    doc_idx = words.text_of(offsets)
    spans, lengths = find_runs(
        run_start_mask(offsets - np.arange(len(offsets))) | run_start_mask(doc_idx)
    )
    first_word = offsets[spans]
    doc_idx = doc_idx[spans]

    byte_starts = words.starts[first_word]
    next_word_starts = np.append(words.starts, len(words.data))[first_word + lengths]
    byte_ends = np.minimum(next_word_starts, words.text_bounds[doc_idx + 1] - 1)
    bounds = lengths_to_offsets(np.bincount(doc_idx, minlength=len(docs)))
    texts = docs["text"].cast(pa.binary()).to_pylist()
    data = words.data.data
    for i in np.flatnonzero(np.diff(bounds)):
        doc_spans = slice(bounds[i], bounds[i + 1])
        starts = [words.text_bounds[i], *byte_ends[doc_spans]]
        ends = [*byte_starts[doc_spans], words.text_bounds[i + 1] - 1]
        texts[i] = b"".join(data[a:b] for a, b in zip(starts, ends))

    spans = pa.StructArray.from_arrays(
        [first_word - words.bounds[doc_idx], lengths], ["start", "length"]
    )
    return pa.table(
        {
            "others": docs["others"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": segment_sums(removed, words.bounds),
            "removed": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans),
        }
    )
