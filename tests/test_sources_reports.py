"""Text sources with exact line numbers, report writing and the command line."""

import os
import tempfile

import pytest

import fixtures as fx
from wayline import cli
from wayline.plans import jobs
from wayline.sources.reports import check_output_path
from wayline.sources.text_files import scan_lines, scan_named_files, union_inputs


def _write(path, text, newline="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", newline))


@pytest.fixture
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_line_numbers_exact_across_splits(spark, small_splits):
    root = tempfile.mkdtemp(prefix="wayline-scan-")
    big = [f"line {i}," + "x" * (i % 37) for i in range(1, 400)]
    _write(f"{root}/landing/20240301/gw/410000.data", "\n".join(big) + "\n")
    _write(f"{root}/landing/20240302/gw/410000.data", "a\r\nb\r\n\r\nc\rd\n", newline="\n")
    _write(f"{root}/landing/_hidden/410000.data", "skip me\n")
    _write(f"{root}/landing/20240301/.tmp.data", "skip me too\n")
    rows = scan_lines(spark, root).collect()
    got = {(r.feed_path, r.line_no): r.line for r in rows}
    assert len(rows) == len(big) + 5
    for i, text in enumerate(big, start=1):
        assert got[("/landing/20240301/gw/410000.data", i)] == text
    second = [got[("/landing/20240302/gw/410000.data", i)] for i in range(1, 6)]
    assert second == ["a", "b", "", "c", "d"]


def test_named_scan_and_missing_name(spark):
    root = tempfile.mkdtemp(prefix="wayline-named-")
    _write(f"{root}/a/410000.data", "x\ny\n")
    _write(f"{root}/b/420000.data", "z\n")
    assert scan_named_files(spark, root, "410000.data").count() == 2
    assert scan_named_files(spark, root, "4*.data").count() == 3
    with pytest.raises(FileNotFoundError, match="nope"):
        scan_named_files(spark, root, "nope.data")


def test_union_reads_a_path_once_per_listing(spark):
    root = tempfile.mkdtemp(prefix="wayline-union-")
    _write(f"{root}/a.data", "1\n2\n")
    _write(f"{root}/b.data", "3\n")
    rows = union_inputs(spark, root, ["/a.data", "/b.data", "/a.data"]).collect()
    assert sorted((r.listing, r.line_no, r.line) for r in rows) == [
        (1, 1, "1"), (1, 2, "2"), (2, 1, "3"), (3, 1, "1"), (3, 2, "2")]
    with pytest.raises(Exception):
        union_inputs(spark, root, ["/missing.data"]).collect()


def _read_dir(out):
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith(("_", ".")):
            continue
        with open(os.path.join(out, name), encoding="utf-8", newline="") as f:
            lines.extend(f.read().split("\n")[:-1])
    return lines


def test_cli_activity_job_and_rerun(spark):
    root = tempfile.mkdtemp(prefix="wayline-cli-")
    _write(f"{root}/feed/landing/20160526/gw/410000.data", "\n".join(fx.FEED_LINES) + "\n")
    _write(f"{root}/feed/landing/20160526/gw/420000.data", "Z9,1,,,,,,2016-05-26 00:00:00,,,,,,,,,1,0\n")
    _write(f"{root}/catalog.txt", "\n".join(fx.CATALOG_LINES) + "\n")
    out = f"{root}/out"
    cli.main(["activity", "--feed", f"{root}/feed", "--catalog", f"{root}/catalog.txt", "--out", out])
    assert len(_read_dir(out)) > len(fx.EXPECTED_ACTIVITY_REPORT)
    code = cli.main(["activity", "--feed", f"{root}/feed", "--name", "410000.data",
                     "--catalog", f"{root}/catalog.txt", "--out", out])
    assert code == 0
    assert len([n for n in os.listdir(out) if not n.startswith(("_", "."))]) == 1
    assert _read_dir(out) == fx.EXPECTED_ACTIVITY_REPORT


def test_cli_bits_and_words(spark):
    root = tempfile.mkdtemp(prefix="wayline-cli2-")
    _write(f"{root}/feed/410000.data", "\n".join(fx.FEED_LINES) + "\n")
    _write(f"{root}/notes/n.txt", "\n".join(b for b in fx.NOTE_BODIES if b is not None) + "\n")
    cli.main(["status-bits", "--feed", f"{root}/feed", "--out", f"{root}/status"])
    assert _read_dir(f"{root}/status") == [f"{b}\t{n}" for b, n in fx.EXPECTED_STATUS]
    cli.main(["alarm-bits", "--feed", f"{root}/feed", "--out", f"{root}/alarm"])
    assert _read_dir(f"{root}/alarm") == [f"{b}\t{n}" for b, n in fx.EXPECTED_ALARM]
    cli.main(["word-count", "--input", f"{root}/notes", "--out", f"{root}/words"])
    expected = sorted(fx.EXPECTED_WORDS, key=lambda w: w[0].encode())
    assert _read_dir(f"{root}/words") == [f"{w}\t{n}" for w, n in expected]


def test_unrelated_output_folder_is_not_replaced(spark):
    root = tempfile.mkdtemp(prefix="wayline-keep-")
    _write(f"{root}/feed/410000.data", "\n".join(fx.FEED_LINES) + "\n")
    _write(f"{root}/mine/notes.txt", "keep me\n")
    with pytest.raises(ValueError, match="not an earlier report output"):
        jobs.run_bit_histogram(jobs.feed_from_text(spark, f"{root}/feed"), f"{root}/mine")
    assert os.path.exists(f"{root}/mine/notes.txt")


def test_cli_fails_on_missing_arguments():
    with pytest.raises(SystemExit) as err:
        cli.main(["activity", "--feed", "/nowhere"])
    assert err.value.code == 2


def test_output_overlapping_input_is_refused_before_deleting(spark):
    root = tempfile.mkdtemp(prefix="wayline-guard-")
    _write(f"{root}/in/sub/410000.data", "\n".join(fx.FEED_LINES) + "\n")
    feed = jobs.feed_from_text(spark, f"{root}/in")
    for out in (f"{root}/in", f"{root}/in/sub", root):
        with pytest.raises(ValueError, match="refusing"):
            jobs.run_bit_histogram(feed, out)
    assert os.path.exists(f"{root}/in/sub/410000.data")
    check_output_path(spark, f"{root}/elsewhere", feed.inputFiles())


def test_cli_parquet_tables_match_report_rows(spark):
    from compare import data_dir
    from wayline.plans.reports import activity_report_lines
    from wayline.sources.tables import read_catalog, read_feed

    folder = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="wayline-cli3-") + "/report"
    cli.main(["activity", "--format", "parquet", "--feed", f"{folder}/telemetry_feed.parquet",
              "--catalog", f"{folder}/vehicle_catalog.parquet", "--out", out])
    want = [r.line for r in activity_report_lines(read_feed(spark, folder), read_catalog(spark, folder)).orderBy("pos").collect()]
    assert _read_dir(out) == want


def test_paths_below_files_globs_and_names_with_plus_signs(spark):
    root = tempfile.mkdtemp(prefix="wayline-paths-")
    _write(f"{root}/a+b/41 0.data", "x\n")
    paths = {r: {x.feed_path for x in scan_lines(spark, r).collect()} for r in (root, f"{root}/a+b/41 0.data", f"{root}/a*")}
    assert paths == {root: {"/a+b/41 0.data"}, f"{root}/a+b/41 0.data": {"/41 0.data"}, f"{root}/a*": {"/a+b/41 0.data"}}


def test_a_stopped_report_can_be_repeated(spark):
    root = tempfile.mkdtemp(prefix="wayline-again-")
    _write(f"{root}/notes/n.txt", "a b a\n")
    _write(f"{root}/out/_temporary/0/part-00000", "left by a stopped run")
    jobs.run_word_count(jobs.notes_from_text(spark, f"{root}/notes"), f"{root}/out")
    assert _read_dir(f"{root}/out") == ["a\t2", "b\t1"]


def test_quarantine_tables_are_replaced_on_a_rerun(spark):
    root = tempfile.mkdtemp(prefix="wayline-quarantine-")
    bad = ["short,line", "P,1,,,,,,never,,,,,,,,,1,0", "P,1,,,,,,2016-05-26 00:00:00,,,,,,,,,0x1,0"]
    _write(f"{root}/feed/410000.data", "\n".join(fx.FEED_LINES[:2] + bad) + "\n")
    _write(f"{root}/catalog.txt", "A1,1,Truck\nA1,1\n")
    for _ in range(2):
        cli.main(["quarantine", "--feed", f"{root}/feed", "--catalog", f"{root}/catalog.txt", "--out", f"{root}/out"])
    lines = {t: [r.line_no for r in spark.read.parquet(f"{root}/out/{t}").collect()] for t in os.listdir(f"{root}/out")}
    assert lines["telemetry_rejects"] == [3] and lines["bad_time_records"] == [4] and lines["flag_word_quarantine"] == [5]
    assert len(lines["catalog_rejects"]) == 1


def test_reports_read_the_text_once(spark):
    root = tempfile.mkdtemp(prefix="wayline-once-")
    _write(f"{root}/gw/410000.data", "\n".join(fx.FEED_LINES) + "\n")
    for name in (None, "41*"):
        feed = jobs.feed_from_text(spark, root, name)
        plan = feed._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan text") == 1 and "Join" not in plan and "Exchange" not in plan
        assert sorted(r.line for r in feed.collect()) == sorted(fx.FEED_LINES)
        assert {r.line_no for r in jobs.feed_from_text(spark, root, name, numbered=True).collect()} == set(range(1, len(fx.FEED_LINES) + 1))
