"""Test the models against held-out data and synthetic file formats and timings."""

import math
import random
from collections import Counter, defaultdict

import pytest

from dotmend.learning import batch_time, clusters, file_types
from dotmend.plans import learning
from tests.support import (
    JPEG,
    make_timestamp,
    append_source_files,
    file,
    item,
    job,
    read_published,
    query,
    make_report,
    values,
    write_source,
)


def write_files(source, named_contents):
    """Write a source dataset with one stored file per (name, content) pair."""
    return write_source(
        source,
        file_catalog=[
            file(n, name, str(n)) for n, (name, _) in enumerate(named_contents)
        ],
        file_store=[
            {"location": str(n), "content": c}
            for n, (_, c) in enumerate(named_contents)
        ],
    )


def forbid_training(monkeypatch, module):
    monkeypatch.setattr(module, "train", lambda *_: pytest.fail("trained again"))


def test_file_type_classifier_on_held_out_files(spark, any_source, target):
    sql = """SELECT workspace_id, file_id, nullif(claimed, ''), location, content
                   FROM files JOIN file_store USING (location)
                   WHERE content IS NOT NULL ORDER BY 1, 2"""
    source_rows = query(any_source, sql)
    results = values(learning.classify_file_types(spark, any_source, target))
    assert [row[:3] for row in results] == [row[:3] for row in source_rows]

    split_by_location = {}
    prediction_by_content = {}
    label_counts = defaultdict(Counter)
    holdout = []
    for (*_, label, location, content), result in zip(source_rows, results):
        held_out, predicted, confidence = result[3:]
        assert split_by_location.setdefault(location, held_out) == held_out
        assert prediction_by_content.setdefault(content, predicted) == predicted
        assert 0 <= confidence <= 1
        if label and held_out:
            holdout.append((label, predicted, content[:4]))
        elif label:
            label_counts[content[:4]][label] += 1
            label_counts["all"][label] += 1
    assert set(prediction_by_content.values()) <= set(label_counts["all"])

    n_correct = sum(label == predicted for label, predicted, _ in holdout)
    baseline = {
        prefix: counts.most_common(1)[0][0]
        for prefix, counts in label_counts.items()
        if counts
    }
    n_baseline_correct = sum(
        label == baseline.get(prefix, baseline["all"]) for label, _, prefix in holdout
    )
    assert n_correct >= n_baseline_correct - 0.03 * len(holdout)
    assert (
        sum(read_published(spark, target, learning.TYPE_ACCURACY, "n_right"))
        == n_correct
    )
    if split_by_location:
        assert 0.1 <= sum(split_by_location.values()) / len(split_by_location) <= 0.3


def test_classifier_distinguishes_containers_by_later_bytes_and_reuses_model(
    spark, source, target, monkeypatch
):
    rng = random.Random(3)
    samples = [
        ("a.docx", b"word/"),
        ("a.docx", b"word/"),
        ("a.XLSX", b"xl/"),
        ("unnamed", b"xl/"),
    ]
    write_files(
        source,
        [(name, b"PK\3\4" + bytes(2000) + marker) for name, marker in samples * 40],
    )

    def classify():
        return values(
            learning.classify_file_types(spark, source, target), "file_id", "predicted"
        )

    assert classify() == list(enumerate(["docx", "docx", "xlsx", "xlsx"] * 40))
    forbid_training(monkeypatch, file_types)
    assert classify() == list(enumerate(["docx", "docx", "xlsx", "xlsx"] * 40))


def test_predictions_are_null_without_labeled_files(spark, source):
    result = learning.classify_file_types(spark, write_files(source, [("a", JPEG)]))
    assert values(result, "predicted", "confidence") == [(None, None)]


def test_clustering_recovers_synthetic_formats(spark, source, target):
    rng = random.Random(4)
    formats = {
        "a.gif": lambda: b"GIF89a" + rng.randbytes(6),
        "a.bmp": lambda: b"BM" + rng.randbytes(10),
        "a.mp4": lambda: b"\0" + rng.randbytes(3) + b"ftyp",
        "a.pdf": lambda: b"%PDF-1." + rng.choice([b"4", b"7"]),
        "empty": lambda: b"",
        "noise": lambda: rng.randbytes(12),
    }
    samples = [
        (name, generate()) for name, generate in formats.items() for _ in range(30)
    ]
    write_files(source, [*samples, ("known", JPEG), ("locked", None)])
    examples = learning.cluster_unknown_files(spark, source, target)

    assignments = read_published(
        spark, target, learning.UNKNOWN_FILES, "file_id", "cluster"
    )
    assert [file_id for file_id, _ in assignments] == list(range(len(samples)))
    pairs = {(samples[file_id][0], cluster) for file_id, cluster in assignments}
    assert len(pairs) == len({cluster for _, cluster in pairs}) == len(formats)
    assert ("noise", clusters.NOISE_CLUSTER) in pairs

    assert values(examples, "n_files", "example_no") == sorted(
        [(30, 1), (30, 2), (30, 3)] * 6
    )
    previews = dict(values(examples, "usual_extension", "as_text"))
    assert previews["gif"].startswith("GIF89a") and previews["mp4"].endswith("ftyp")


def test_every_unknown_file_is_in_one_cluster(spark, any_source):
    sql = "SELECT count(*) FROM files JOIN stored USING (location) WHERE detected = ''"
    sizes = dict(
        values(learning.cluster_unknown_files(spark, any_source), "cluster", "n_files")
    )
    assert [(sum(sizes.values()),)] == query(any_source, sql)


def test_batch_time_model_beats_constant_rate_baseline_on_holdout(spark, data_dir):
    source = str(data_dir / "sf0.01")
    sql = """SELECT reported_at < '2025-06-01', report_id, batch_files, elapsed_ms
                   FROM reports WHERE error_text IS NULL AND batch_files > 0 AND elapsed_ms > 0"""
    calls = query(source, sql)
    train_calls = [call for call in calls if call[0]]
    ms_per_file = sum(call[3] for call in train_calls) / sum(
        call[2] for call in train_calls
    )

    rows = values(learning.predict_batch_time(spark, source))
    assert [row[:3] for row in rows] == sorted(
        call[1:] for call in calls if not call[0]
    )
    model_error = sum(abs(predicted - elapsed) for _, _, elapsed, predicted in rows)
    assert model_error < 0.8 * sum(
        abs(ms_per_file * n_files - elapsed) for _, n_files, elapsed, _ in rows
    )


def test_saved_model_predicts_batch_times_and_job_runtimes(
    spark, source, target, monkeypatch
):
    def make_call(report_id, seconds, worker_id, n_files, **overrides):
        timing = {"batch_files": n_files, "elapsed_ms": 100 * worker_id * n_files}
        return make_report(
            report_id, seconds, worker_id=worker_id, **timing | overrides
        )

    train_calls = [make_call(n, 0, 1 + n % 2, 1 + n % 7) for n in range(200)]
    holdout_calls = [
        make_call(200, 9, 2, 5, elapsed_ms=10**9),
        make_call(201, 9, 99, 2**31 - 1, workspace_id=None),
    ]
    pending_counts = {1: 12, 2: 5, 3: 1}
    write_source(
        source,
        worker_reports=[*train_calls, *holdout_calls, *holdout_calls],
        job_queue=[job(1, 2, owner_id=2), job(2, 2, owner_id=1), job(3, 5), job(4)],
        job_worklist=[
            item(n, "a", job_id=job_id)
            for job_id in pending_counts
            for n in range(pending_counts[job_id])
        ],
    )
    result = learning.predict_batch_time(
        spark, source, target, training_end=make_timestamp(5)
    )
    [(_, known_worker_ms), (_, unseen_worker_ms)] = values(
        result, "report_id", "predicted_ms"
    )
    assert (
        known_worker_ms == pytest.approx(1000, rel=0.1)
        and 0 <= unseen_worker_ms < math.inf
    )

    forbid_training(monkeypatch, batch_time)
    forecast = learning.forecast_job_runtime(
        spark, source, target, 5, training_end=make_timestamp(5)
    )
    assert values(forecast, "job_id", "n_pending", "n_batches", "forecast_seconds") == [
        (1, 12, 3, pytest.approx(2.4, rel=0.1)),
        (2, 5, 1, pytest.approx(0.5, rel=0.1)),
    ]


def test_forecast_retrains_on_new_calls_without_evicting_models(
    spark, source, target, monkeypatch
):
    def make_calls(report_ids, elapsed_ms):
        return [
            make_report(n, 0, batch_files=10, elapsed_ms=elapsed_ms) for n in report_ids
        ]

    def forecast():
        return (
            learning.forecast_job_runtime(spark, source, target)
            .first()
            .forecast_seconds
        )

    backlog = [item(n, "a") for n in range(10)]
    write_source(source, job_queue=[job()], job_worklist=backlog)
    append_source_files(source, worker_reports=make_calls(range(10), 1000))
    learning.predict_batch_time(spark, source, target)
    assert forecast() == pytest.approx(1, rel=0.1)
    append_source_files(source, worker_reports=make_calls(range(10, 300), 100_000))
    assert forecast() > 80
    forbid_training(monkeypatch, batch_time)
    learning.predict_batch_time(spark, source, target)
    assert forecast() > 80


@pytest.mark.parametrize(
    "n_earlier, expected", [(0, None), (1, pytest.approx(70, rel=0.01))]
)
def test_batch_time_prediction_with_minimal_training_data(
    spark, source, n_earlier, expected
):
    calls = [
        make_report(n, 9 - 9 * n, batch_files=7, elapsed_ms=70)
        for n in range(n_earlier + 1)
    ]
    write_source(source, worker_reports=calls)
    result = learning.predict_batch_time(spark, source, training_end=make_timestamp(5))
    assert values(result, "predicted_ms") == [expected]
