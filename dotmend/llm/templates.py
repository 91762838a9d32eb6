"""Extract the main text of web pages by removing site-level boilerplate.

Every DOM subtree is hashed, and Spark counts how many pages of each host contain each hash.
Frequent subtrees make up the site template and are removed regardless of their markup.
Boilerplate that varies between pages, such as ads and user comments, is detected from its markup.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dotmend.llm.markup import IN_ARTICLE, UNMARKED, Page
from dotmend.llm.runtime import Scratch, keep, ship_library
from dotmend.llm.urls import extract_host
from dotmend.operators.joins import lookup_join

# Broadcast threshold, in subtree hashes across all hosts. Larger template tables are shuffled.
MAX_BROADCAST_SUBTREES = 500_000


@dataclass(frozen=True)
class TemplateThresholds:
    """Frequency thresholds for classifying a subtree as part of a host's template.

    Attributes:
        pages: Minimum number of distinct pages that contain the subtree.
        share: Minimum fraction of the host's distinct pages that contain the subtree.
        article_share: Minimum fraction for a subtree inside an article, where quotes are common.
    """

    pages: int = 3
    share: float = 0.3
    article_share: float = 0.8


def extract_text(
    pages: DataFrame, recurrence: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Extract the main text from each row's full ``html``, removing its ``url`` host's template.

    Blocks are joined with newlines in document order. If a page marks up an article or main
    section, only that is used. Otherwise the smallest element containing the title and most of the
    text is used, falling back to the whole page. Link-only blocks outside articles are dropped.
    Null or empty HTML yields empty text, and a page without a host has no template. Pages are
    deduplicated by text for counting, so copies and duplicate rows are not mistaken for a template.

    Returns:
        The input rows with a ``text`` column added or replaced.
    """
    templates = detect_site_templates(pages, recurrence)
    estimated_size = templates.agg(F.sum(F.size("template") + 4)).first()[0] or 0
    templates = templates.hint(
        "broadcast" if estimated_size <= MAX_BROADCAST_SUBTREES else "merge"
    )

    @F.arrow_udf("string")
    def remove_boilerplate(html_batch: pa.Array, template_batch: pa.Array) -> pa.Array:
        entries = (template.values for template in template_batch)
        frequencies = (
            dict(zip(*(f.tolist() for f in e.flatten()))) if e else {} for e in entries
        )
        texts = map(
            main_text,
            _parse_pages(html_batch),
            frequencies,
            [recurrence] * len(html_batch),
        )
        return pa.array(texts, pa.string())

    keyed_pages = pages.select(
        extract_host(F.col("url")).alias("host"), F.struct("*").alias("row")
    )
    text = remove_boilerplate("row.html", "template")
    joined = lookup_join(keyed_pages, templates, ["host"])
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def detect_site_templates(
    pages: DataFrame, recurrence: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return the ``template`` (subtree hashes and page fractions) of each ``host`` that has one.

    Template size is bounded by the average subtree count per page divided by the minimum fraction.
    """
    ship_library(pages.sparkSession)

    def hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content_hashes, subtree_hashes = [], []
            for page in _parse_pages(batch["html"]):
                content_hashes.append(
                    xxh3_64_intdigest(main_text(page, {}, recurrence).encode()) >> 1
                )
                subtree_hashes.append(
                    sorted({subtree.hash for subtree in page.subtrees})
                )
            columns = [
                pa.array(content_hashes, pa.int64()),
                pa.array(subtree_hashes, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(
                [batch["host"], *columns], ["host", "content", "subtrees"]
            )

    pages_with_host = pages.select(
        extract_host(F.col("url")).alias("host"), "html"
    ).where("host != ''")
    hashed_pages = pages_with_host.mapInArrow(
        hash_pages, "host string, content long, subtrees array<long>"
    )
    distinct_pages = hashed_pages.groupBy("host", "content").agg(
        F.min("subtrees").alias("subtrees")
    )
    with Scratch(pages.sparkSession) as scratch:
        distinct_pages = scratch.store(distinct_pages)
        page_counts = distinct_pages.groupBy("host").agg(
            F.count("*").alias("site_pages")
        )
        subtrees = distinct_pages.select("host", F.explode("subtrees").alias("hash"))
        subtree_counts = subtrees.groupBy("host", "hash").count()
        return keep(
            lookup_join(
                subtree_counts.where(F.col("count") >= recurrence.pages),
                page_counts,
                ["host"],
                "inner",
            )
            .withColumn("share", F.col("count") / F.col("site_pages"))
            .where(F.col("share") >= recurrence.share)
            .groupBy("host")
            .agg(F.collect_list(F.struct("hash", "share")).alias("template"))
        )


def main_text(
    page: Page, template: dict[int, float], recurrence: TemplateThresholds
) -> str:
    """Return a page's main text, given a map of template subtree hash to fraction of site pages."""
    template_deltas = [0] * (len(page.blocks) + 1)
    for subtree in page.subtrees if template else ():
        threshold = (
            recurrence.article_share if subtree.mark == IN_ARTICLE else recurrence.share
        )
        if template.get(subtree.hash, -1) >= threshold:
            template_deltas[subtree.first] += 1
            template_deltas[subtree.end] -= 1
    content_mask = [
        not (depth or block.furniture)
        for block, depth in zip(page.blocks, accumulate(template_deltas))
    ]
    mark = max(
        (block.mark for block in compress(page.blocks, content_mask)), default=UNMARKED
    )
    keep_links = mark == IN_ARTICLE
    texts = [
        (
            block.text
            if is_content and block.mark == mark and (keep_links or not block.linked)
            else ""
        )
        for block, is_content in zip(page.blocks, content_mask)
    ]
    return "\n".join(
        filter(None, texts if mark else texts[_find_titled_section(page, texts)])
    )


def _find_titled_section(page: Page, texts: list[str]) -> slice:
    """Return the block slice of the smallest subtree with a title and most of the body text."""
    title_mask = [
        bool(text) and block.heading == "h1" for block, text in zip(page.blocks, texts)
    ]
    if any(title_mask):
        body_offsets = [
            0,
            *accumulate(
                len(text) * (not is_title) for text, is_title in zip(texts, title_mask)
            ),
        ]
        # Subtrees are in post-order, so descendants come before their ancestors.
        for subtree in page.subtrees:
            has_most_text = (
                2 * (body_offsets[subtree.end] - body_offsets[subtree.first])
                > body_offsets[-1]
            )
            if has_most_text and any(title_mask[subtree.first : subtree.end]):
                return slice(subtree.first, subtree.end)
    return slice(None)


def _parse_pages(html_batch: pa.Array) -> Iterator[Page]:
    for html in html_batch.cast(pa.large_binary()):
        yield Page((html.as_py() or b"").decode(errors="replace"))
