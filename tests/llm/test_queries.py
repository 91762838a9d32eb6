"""Validate the queries on the sample tables against reference SQL or held-out rows."""

import html
import math
import re
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from dotmend.llm import queries, tokens
from tests.support import assert_same_table

QUERIES_WITH_SQL = (
    "nearest_vectors url_verdicts similar_documents repeated_passages benchmark_overlap"
)


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL.split())
def test_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages", "benchmark"):
            conn.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = conn.sql(queries.get_reference_sql(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, sample).toArrow(), expected)


def held_out_rows(spark, sample_dir, query, table, n_folds, test_fold):
    rows = (
        query(spark, sample_dir)
        .join(queries.read(spark, sample_dir, table), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % n_folds == test_fold)
        for row in rows
    )
    return [row for row in rows if row.held_out]


def test_quality_classifier_accuracy_on_held_out_documents(spark, sample):
    rows = held_out_rows(spark, sample, queries.quality_scores, "labels", 3, 1)
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.95


def test_language_identification_accuracy_on_held_out_documents(spark, sample):
    rows = held_out_rows(spark, sample, queries.document_languages, "documents", 5, 0)
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in rows]) > 0.97
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample):
    rows = held_out_rows(
        spark, sample, queries.language_model_scores, "documents", 7, 2
    )
    assert sum(row.base_score for row in rows) < sum(row.score for row in rows) < 0


def test_extracted_page_text_matches_article_content(spark, sample):
    rows_by_page_id = {
        row.page_id: row for row in queries.page_texts(spark, sample).collect()
    }
    for page in queries.read(spark, sample, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert rows_by_page_id.pop(page.page_id) == (
            page.page_id,
            page.url,
            text,
            len(text),
        )
    assert not rows_by_page_id


def test_packed_pieces_match_tokenizer_ids_with_near_optimal_packing(spark, sample):
    tokenizer = Tokenizer.from_file(
        tokens.resolve_tokenizer_path(queries.TOKENIZER_FILE)
    )
    tokens_by_doc = {
        doc.doc_id: np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc in queries.read(spark, sample, "documents").collect()
    }
    pieces = queries.packed_pieces(spark, sample).collect()
    n_tokens = sum(map(len, tokens_by_doc.values()))
    assert all(
        zlib.crc32(tokens_by_doc[p.doc_id][p.start :][: p.length]) == p.ids_crc32
        for p in pieces
    )
    assert sum(piece.length for piece in pieces) == n_tokens
    assert len({piece.sequence_id for piece in pieces}) <= math.ceil(
        n_tokens / 1024 * 1.005
    )
