import random
import re

import pytest

from dotmend.llm import runtime, urls
from tests.llm.corpora import lower, sorted_tuples, with_clashing_columns


def frame(spark, page_urls):
    return spark.createDataFrame([(url,) for url in page_urls], "url string")


def brute_force(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(url_match[1]), url_match[2]) if url_match else ("", "")
    label_starts = [0, *(i + 1 for i, char in enumerate(host) if char == ".")]
    wildcard_regexes = {"*": ".*", "^": r"(?:\A|\Z|[^A-Za-z0-9])"}
    matching_rules = []
    for verdict, pattern, priority in rules:
        regex = re.compile(
            "".join(wildcard_regexes.get(c, re.escape(c)) for c in pattern), re.DOTALL
        )
        if any(regex.match(host + path, start) for start in label_starts):
            matching_rules.append((priority, len(pattern), verdict, pattern))
    _, _, verdict, pattern = max(matching_rules, default=(0, 0, "allow", None))
    return url, host, path, pattern, verdict


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_indexed_rule_lookup_matches_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(broadcast_rows)
    parts = [
        "a",
        "b",
        "ab",
        "B",
        "1",
        ".",
        ".",
        "/",
        "/",
        "-",
        "é",
        "(",
        "\\",
        "$",
        "\n",
    ]

    def random_string(choices, max_parts):
        return "".join(rng.choices(choices, k=rng.randint(2, max_parts)))

    rules = [
        (
            rng.choice(["allow", "block"]),
            random_string([*parts, *"***^^"], 5),
            rng.randrange(2),
        )
        for _ in range(400)
    ]
    page_urls = [f"http://{random_string([*parts, '?', '#'], 9)}" for _ in range(600)]
    page_urls += [None, "", "no scheme", page_urls[0]]
    actual = urls.apply_url_rules(
        frame(spark, page_urls), urls.build_rule_table(spark, rules)
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force(url, rules) for url in page_urls
    )


def test_site_rules_match_subdomains_and_path_prefixes(spark):
    rules = [
        ("allow", "org/", 0),
        ("block", "example.org/en/1", None),
        ("block", None, 9),
    ]
    expected = {
        "https://WWW.Example.ORG/en/123?x=1": ("example.org/en/1", "block"),
        "https://example.org/en/1" + "x/" * 100_000: ("example.org/en/1", "block"),
        "https://example.org/EN/1": ("org/", "allow"),
        "https://notexample.org/en/1": ("org/", "allow"),
        "https://example.org": (None, "unsure"),
        "https://example.org:80/en/1": (None, "unsure"),
        "https://example.net/a.example.org/en/1": (None, "unsure"),
    }
    pages = with_clashing_columns(frame(spark, expected))
    actual = urls.apply_url_rules(
        pages, urls.build_rule_table(spark, rules), default="unsure"
    ).collect()
    assert {row.url: (row.rule, row.verdict) for row in actual} == expected
    assert all(row.row == "row" and "example" in row.host for row in actual)


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = urls.build_rule_table(
        spark, [("block", p, 0) for p in ("shop.com/cart/x", "*bet*", "com/")]
    )
    url_tokens_df = spark.createDataFrame(
        [(t,) for t in "com com com shop cart cart".split()], ["token"]
    )
    index = urls._index_rules(rules, url_tokens_df).select("pattern", "token").collect()
    assert dict(index) == {"shop.com/cart/x": "shop", "*bet*": "", "com/": "com"}


def test_handles_empty_rules_and_empty_input(spark):
    empty_rules = urls.build_rule_table(spark, [])
    result_df = urls.apply_url_rules(frame(spark, ["a://b/c"]), empty_rules)
    assert result_df.first() == ("a://b/c", "b", "/c", None, "allow")
    assert urls.apply_url_rules(frame(spark, []), empty_rules).collect() == []
