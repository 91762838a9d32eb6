import random
import re

import pytest

from dotmend.llm import runtime
from dotmend.llm.decontamination import (
    PositionalIndex,
    measure_contamination,
    drop_contaminated,
    find_matches,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lower,
    random_words,
    sorted_tuples,
    with_clashing_columns,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force(rows, items, window):
    phrases = [
        (item_id, words[start : start + window])
        for item_id, text in items
        if (words := tokenize(text))
        for start in range(max(len(words) - window, 0) + 1)
    ]
    for doc_id, text in rows:
        words, hit, found = tokenize(text), set(), set()
        for item_id, phrase in phrases:
            for start in (i for i, word in enumerate(words) if word == phrase[0]):
                if words[start : start + len(phrase)] == phrase:
                    hit.update(range(start, start + len(phrase)))
                    found.add(item_id)
        yield doc_id, len(words), len(hit), sorted(found - {None}), bool(hit)


@pytest.mark.parametrize("window, broadcast_rows", [(10, 10**6), (3, 0)])
def test_hits_equal_brute_force(spark, monkeypatch, window, broadcast_rows):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(window)
    passages = [
        random_words(rng, rng.randint(1, 25), rng.choice([2, 30])) for _ in range(25)
    ]
    items = list(enumerate(map(" ".join, passages)))
    items += [
        items[0],
        (3, "É ß"),
        (90, items[1][1]),
        (None, "nameless"),
        (91, None),
        (92, "?!"),
    ]
    texts = [
        rng.choice([" ", ", ", "_\n"]).join(
            random_words(rng, rng.randrange(9), 30)
            + apply_random_edits(rng, rng.choice(passages) * 2, rng.randrange(2))
        )
        for _ in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0].upper(), "É-ß", "é ß", "a nameless one"]
    texts.append(" ".join(["filler"] * 100_000 + passages[2]))
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (None, None),
    ]
    docs, tests = map(
        with_clashing_columns, (documents(spark, rows), benchmark(spark, items))
    )
    found = measure_contamination(docs, tests, window).collect()
    assert sorted_tuples(found) == sorted_tuples(brute_force(rows, items, window))


def test_proximity_matches_allow_inserted_words(spark):
    texts = [
        "so the red fox ran",
        "the red fox then ran",
        "the red fox at last ran",
        "the red ran",
    ]
    docs = documents(spark, list(enumerate(texts)))
    found = find_matches(
        docs, benchmark(spark, [(7, "The red fox ran.")]), slop=1
    ).collect()
    assert sorted_tuples(found) == [
        (0, 7, 0, 1, [1, 2, 3, 4]),
        (1, 7, 0, 0, [0, 1, 2, 4]),
    ]


def test_clean_rows_stay_as_they_are(spark):
    rows = [
        (1, "a b c"),
        (1, "a c b"),
        (None, "A, B, C!"),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    kept = drop_contaminated(docs, benchmark(spark, [(1, "a b c")])).collect()
    assert sorted_tuples(kept) == sorted_tuples(docs.collect()[i] for i in (1, 3, 4, 5))


def test_no_items_hit_nothing_and_no_rows_give_no_rows(spark):
    found = measure_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert sorted_tuples(found.collect()) == [(1, 2, 0, [], False)]
    assert (
        measure_contamination(
            documents(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_a_kept_index_serves_later_searches_but_no_changed_text(spark, tmp_path):
    docs = documents(spark, [(1, "a b c"), (2, "c b a"), (3, "a b"), (None, None)])
    PositionalIndex.build(docs, f"{tmp_path}/index")
    index = PositionalIndex.load(spark, f"{tmp_path}/index")
    items = spark.createDataFrame([(1, "A, b")], "item_id long, text string")
    clean = drop_contaminated(docs.where("NOT doc_id <=> 3"), items, index=index)
    assert {row.doc_id for row in clean.collect()} == {2, None}
    with pytest.raises(ValueError, match="new or changed"):
        measure_contamination(documents(spark, [(2, "a b")]), items, index=index)
