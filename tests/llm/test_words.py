import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dotmend.llm.parcels import RecordCodec
from dotmend.llm.words import Words, iter_slices, window_hashes
from tests.llm.corpora import lower, split

TEXTS = st.lists(
    st.none() | st.text("abAÉ \t\n\x0b\x00\x1c\x85", max_size=60), max_size=8
)


@settings(max_examples=200)
@given(TEXTS)
def test_words_and_hashes_match_reference_tokenizer(texts):
    words = Words(pa.array(texts, pa.string()), lower=True)
    expected = [word for text in texts for word in split(lower(text))]
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert words.spaced().decode() == "".join(f" {word}" for word in expected) + " "
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)] + [
        "a" * 100,
        "a" * 100 + "\0",
    ]
    assert len(set(Words(pa.array(variants)).hashes())) == len(variants)


@settings(max_examples=100)
@given(st.lists(st.sampled_from("ab"), max_size=80), st.integers(1, 21))
def test_window_hashes_match_only_for_equal_windows(words, width):
    hashes = window_hashes(Words(pa.array([" ".join(words)])).hashes(), width).tolist()
    windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_slices_cover_all_texts_in_order():
    texts = pa.array(["a" * 900, None, "", "b" * 5000, "c"])
    assert [(part.start, part.stop) for part in iter_slices(texts, 1000)] == [
        (0, 2),
        (2, 4),
        (4, 5),
    ]


def test_record_codec_groups_records_by_address():
    codec = RecordCodec(value=np.int16, sender=np.uint8)
    packed = codec.pack(np.array([7, 2, 7]), value=np.array([-1, 5, 3]), sender=9)
    assert packed["address"].to_pylist() == [2, 7]
    assert sorted(codec.unpack(packed.slice(1)).value) == [-1, 3]
    assert codec.unpack(packed).sender.tolist() == [9, 9, 9]
    assert len(codec.pack(np.array([], int), value=np.array([], int), sender=9)) == 0
