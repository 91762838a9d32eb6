"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dotmend.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from dotmend.llm.parcels import to_binary_array
from dotmend.llm.runtime import release_memory, ship_library
from dotmend.llm.words import SPACE, iter_slices

# Bytes of text that share one word dictionary, and bytes of text whose ids are in memory at once.
VOCABULARY_BYTES = 40 << 20
SLICE_BYTES = 1 << 20

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORDS_PER_TEXT, _WORDS_PER_CALL = 100, 20_000


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Null text is treated as empty
    and yields one piece containing only ``end_id``. Rows are split independently, even if
    ``doc_id`` is null or duplicated. Other columns are ignored.

    Args:
        tokenizer_file: Path to a byte-level BPE tokenizer in the ``tokenizers`` library format.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
        and ``ids`` (little-endian uint32 values).
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be positive, not {capacity}")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    _require_byte_level(json.loads(tokenizer_json))
    ship_library(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _CachingEncoder(Tokenizer.from_str(tokenizer_broadcast.value))
        for batch in batches:
            row_offset = 0
            for ids, counts in encoder.encode(batch["text"]):
                ids = np.insert(ids, np.cumsum(counts), end_id)
                yield _split_into_pieces(
                    batch["doc_id"].slice(row_offset, len(counts)),
                    ids,
                    counts + 1,
                    capacity,
                )
                row_offset += len(counts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    tokens_span_spaces = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in config["added_tokens"]
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or tokens_span_spaces
    ):
        raise ValueError(
            "the tokenizer must be byte-level, and split the unchanged text at spaces"
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // capacity)
    doc_idx = np.repeat(np.arange(len(counts)), n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    ends = counts[doc_idx] - capacity * (n_pieces[doc_idx] - 1 - piece_idx)
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }
    )


class _CachingEncoder:
    """Encoder that matches the tokenizer's output but tokenizes each distinct word only once.

    No token spans a visible character and a following space, so it is safe to split text there.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text token counts for each slice of ``texts``."""
        for vocab_slice in iter_slices(texts, VOCABULARY_BYTES):
            parts = (
                _pretokenize(texts[vocab_slice][part])
                for part in iter_slices(texts[vocab_slice], SLICE_BYTES)
            )
            words, text_offsets = zip(*parts)
            words = pa.chunked_array(words).dictionary_encode()
            release_memory()
            ids, starts, lengths = self._encode_words(words.chunk(0).dictionary)
            for chunk, offsets in zip(words.chunks, text_offsets):
                word_idx = chunk.indices.to_numpy()[:-1]
                counts = lengths.take(word_idx)
                yield ids.take(
                    concat_ranges(starts.take(word_idx), counts)
                ), segment_sums(counts, offsets)

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, plus each word's start offset and token count."""
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            data, offsets = _get_string_buffers(words.slice(start, _WORDS_PER_CALL))
            # Call overhead is high, so keep words concatenated where the tokenizer splits anyway.
            is_boundary = ~_split_point_mask(data)[offsets] | (
                np.arange(len(offsets)) % _WORDS_PER_TEXT == 0
            )
            split_offsets, raw_bytes = offsets[is_boundary].tolist(), data.tobytes()
            texts = [
                raw_bytes[a:b].decode()
                for a, b in zip(split_offsets, split_offsets[1:])
            ]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
                )
            )
            lengths.append(
                np.diff(
                    np.searchsorted(
                        lengths_to_offsets(self._token_bytes[ids[-1]]), offsets
                    )
                )
            )
        lengths = np.concatenate(lengths)
        return np.concatenate(ids), lengths_to_offsets(lengths)[:-1], lengths


def _get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based offsets of an Arrow string array."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_point_mask(data: np.ndarray) -> np.ndarray:
    """Flag spaces that follow a known visible character, with one extra entry for the end."""
    is_visible = (data > SPACE) & (data < 0x7F)
    # U+00C0 to U+07FF (two-byte UTF-8 with lead bytes C3 to DF) contains no whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_visible[:-1] & (data[1:] == SPACE)
    return is_split_point


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words (with leading spaces and a final empty sentinel) and per-text offsets."""
    texts = texts.cast(pa.string()).fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array(
            [text.decode(errors="replace") for text in texts.cast("binary").tolist()]
        )
    data, offsets = _get_string_buffers(texts)
    split_points = _split_point_mask(data)
    split_points[offsets] = True
    split_points = np.flatnonzero(split_points)
    return to_binary_array(data, np.append(split_points, len(data))), np.searchsorted(
        split_points, offsets
    )
