import pytest

from dotmend import cli
from dotmend.jobs import JOBS
from dotmend.schema import CATALOG
from tests.support import PNG, file, make_hit, job, read_published, values, write_source


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_repair_reads_options_from_flags(spark, source, target, tmp_path, capsys):
    (tmp_path / "one").write_bytes(PNG)
    (tmp_path / "two").write_bytes(b"text")
    files = [file(1, "a", r"\\h\s\one", file_type=0), file(2, "b", r"\\h\s\two")]
    write_source(
        source, file_catalog=files, search_hits=[make_hit()], job_queue=[job()]
    )
    flags = ["--all-types", "--on-unknown", "keep", "--signature", "89504E47=png"]
    flags += ["--mount", rf"\\h\s={tmp_path}"]
    cli.main(["repair_catalog", source, "--target", target, *flags])
    assert read_published(spark, target, CATALOG, "filename") == ["a.png", "b"]
    assert "a.png" in capsys.readouterr().out


def test_save_flag_writes_full_result(spark, source, target):
    write_source(
        source,
        case_documents=[{"workspace_id": 1, "document_id": n} for n in range(50)],
    )
    flags = ["--condition", "high=document_id >= 9", "--save", target]
    cli.main(["search_by_predicates", source, *flags])
    assert values(spark.read.parquet(target), "document_id") == list(range(9, 50))


def test_invalid_argument_exits_with_error_message(source, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["repair_catalog", write_source(source), "--target", source])
    assert exc_info.value.code == 2 and "overlaps" in capsys.readouterr().err
