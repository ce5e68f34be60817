"""Jobs over real files: numbered lines, list files as tables, and restarts from saved folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from richlens.plans import raw_lines, reports
from richlens.sources.lines import list_tables_from_files, read_numbered_lines, read_people_csv
from tests.comparing import normalise


def _folder(files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="richlens-files-")
    for name, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(content)
    return folder


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture
def small_blocks(spark):
    """Splits files after a few lines, as large files are split."""
    names = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_lines_are_numbered_across_blocks(spark, small_blocks):
    # Made-up lines of uneven length, some empty.
    texts = {"a.csv": ["x" * (k * 7 % 60) for k in range(150)], "deep/b.csv": ["é,1", "", "last"], "empty.csv": []}
    folder = _folder({name: "".join(f"{line}\n" for line in lines) for name, lines in texts.items()})
    got = {(r.file_name.split(folder + "/")[1], r.line_no): r.value for r in read_numbered_lines(spark, folder).collect()}
    assert got == {(name, k): line for name, lines in texts.items() for k, line in enumerate(lines, 1)}


def test_line_jobs_agree_on_files_and_tables(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/rich_list_lines.parquet").orderBy("file_name", "line_no").collect()
    files: dict[str, list[str]] = {}
    for r in lines:
        files.setdefault(r.file_name, []).append(r.value.removesuffix("\r"))
    tables = list_tables_from_files(spark, _folder({name: "\r\n".join(v) + "\r\n" for name, v in files.items()}))
    assert _rows(reports.country_report(spark, tables)) == _rows(reports.country_report(spark, tiny))
    assert _rows(raw_lines.ingest_rich_list_csv(spark, tables).drop("file_name")) == _rows(raw_lines.ingest_rich_list_csv(spark, tiny).drop("file_name"))


def test_restart_from_saved_folders(spark):
    # Made-up reports of two runs; the first has two part files.
    saved = _folder({"one/part-00000": "17\t2\n25\t3\n", "one/part-00001": "18\t5\nbad line here\n", "two/part-00000": "200\t1\n"})
    bands = reports.age_band_resume_from_folder(spark, saved)
    assert sorted((r.run.rsplit("/", 1)[1], r.age_band, r.n) for r in bands.collect()) == [("one", "15-24", 7), ("one", "25-34", 3), ("two", "Unknown", 1)]

    saved = _folder({"part-00000": "Real_Estate\t   0.0%   2   30   15.0   Ann_Lee\n", "part-00001": "Tech\t   0.0%   1   2.0E7   2.0E7   X\nTech\t   0.0%   1   70   7.0E1   Bo_Ek\n"})
    shares = reports.sector_share_resume_from_folder(spark, saved)
    assert [(r.idx, r.category, r.pct, r.top_person) for r in shares.orderBy("idx").collect()] == [(0, "Tech", 70.0, "Bo Ek"), (1, "Real Estate", 30.0, "Ann Lee")]


def test_bad_numbers_fail_on_request(spark):
    # Made-up person with a worth that is not a number.
    folder = _folder({"list.csv": "1,many,Tech,Ann Lee,50,Norway" + "," * 22 + "\n"})
    assert read_people_csv(spark, folder).first().final_worth is None
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_people_csv(spark, folder, on_bad_number="fail").collect()
