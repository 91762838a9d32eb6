"""Sketch and sample estimates stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import pytest

from dotmend.plans import reporting
from tests.support import item, query, values, write_source

FILE_TYPE_SQL = (
    "CASE detected WHEN '' THEN 'unknown' ELSE coalesce(detected, 'unreadable') END"
)


def test_backlog_estimates(spark, any_source):
    exact = query(
        any_source,
        """SELECT workspace_id, count(*),
               count(DISTINCT (workspace_id, document_id)) FILTER (document_id IS NOT NULL),
               count(DISTINCT location)
           FROM files WHERE is_image AND dotless
           GROUP BY ROLLUP (workspace_id) ORDER BY 1 NULLS FIRST""",
    )
    estimated = values(reporting.approx_backlog(spark, any_source))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=3)


def test_size_quantiles(spark, any_source):
    sql = f"""SELECT {FILE_TYPE_SQL}, list(size_bytes ORDER BY size_bytes)
                    FROM stored WHERE size_bytes IS NOT NULL GROUP BY 1"""
    sizes = dict(query(any_source, sql))
    estimated = values(reporting.approx_size_quantiles(spark, any_source))
    assert {row[0]: row[1] for row in estimated} == {
        file_type: len(s) for file_type, s in sizes.items()
    }
    for file_type, n, *estimates in estimated:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranks = [
                rank
                for rank, size in enumerate(sizes[file_type], 1)
                if size == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


def test_type_mix(spark, any_source):
    sql = f"""SELECT {FILE_TYPE_SQL}, count(*) FROM files LEFT JOIN stored USING (location)
                    WHERE is_image AND dotless GROUP BY 1"""
    exact = Counter(dict(query(any_source, sql)))
    rows = values(reporting.estimate_type_mix(spark, any_source))
    assert [row[0] for row in rows] == ["jpg", "tif", "unknown", "unreadable"]
    for file_type, n_dotless, n_sampled, fraction in rows:
        assert n_dotless == exact.total()
        assert abs(n_sampled - n_dotless / 10) <= 1.5 * math.sqrt(n_dotless) + 1
        if n_sampled:
            assert abs(fraction - exact[file_type] / n_dotless) <= 2.5 / math.sqrt(
                n_sampled
            )
        else:
            assert fraction is None

    full_sample = values(reporting.estimate_type_mix(spark, any_source, chance=1))
    assert (
        Counter(
            {file_type: round(n * (frac or 0)) for file_type, _, n, frac in full_sample}
        )
        == exact
    )


def test_review_sample_has_expected_rows_and_stratum_sizes(spark, any_source):
    ready = defaultdict(set)
    sampled = defaultdict(list)
    sql = "SELECT workspace_id, job_id, file_id, filename FROM items WHERE status = 3"
    for workspace, *row in query(any_source, sql):
        extension = row[-1][-3:] if row[-1].endswith((".jpg", ".tif")) else "other"
        ready[workspace, extension].add(tuple(row))
    for row in values(reporting.sample_renames_for_review(spark, any_source, draws=3)):
        sampled[row[:2]].append(row[4:])
        assert row[2:4] == (len(sampled[row[:2]]), len(ready[row[:2]]))
    for stratum, rows in ready.items():
        assert (
            len(rows.intersection(sampled[stratum]))
            == len(sampled[stratum])
            == min(3, len(rows))
        )


def test_review_sample_is_seeded_and_not_biased_by_id(spark, source):
    write_source(source, job_worklist=[item(n, "a.jpg", 3) for n in range(1000)])

    def sample_ids(seed):
        return values(
            reporting.sample_renames_for_review(spark, source, seed=seed), "file_id"
        )

    first_sample = sample_ids(1)
    assert first_sample == sample_ids(1) != sample_ids(2)
    assert len(first_sample) == 20 and 250 < sum(first_sample) / 20 < 750
