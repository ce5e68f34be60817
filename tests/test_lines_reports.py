"""Raw-line jobs and report jobs against plain-Python versions and DuckDB."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict

import pytest

from richlens.plans import raw_lines, reports
from richlens.sources import reports as saved
from tests import brute
from tests.comparing import assert_same, duck, normalise


def _lines(spark, d):
    return [tuple(r) for r in spark.read.parquet(f"{d}/rich_list_lines.parquet").collect()]


def _out():
    return os.path.join(tempfile.mkdtemp(prefix="richlens-test-"), "out")


def _report(df):
    return sorted((r["key"], r["value"]) for r in df.collect())


@pytest.fixture(scope="module")
def lines(spark, odd):
    return _lines(spark, odd)


def test_ingest_and_quarantine_match_line_by_line(spark, odd, lines):
    out = _out()
    got_people = sorted(tuple(r) for r in raw_lines.ingest_rich_list_csv(spark, odd, out).collect())
    got_rejects = sorted(tuple(r) for r in raw_lines.rejected_rows(spark, out).collect())
    want_people, want_rejects = [], []
    for file_name, line_no, value in lines:
        outcome, reason, row = brute.classify(value)
        if outcome == "accepted":
            want_people.append((file_name, line_no, *row))
        elif outcome == "rejected":
            want_rejects.append((file_name, line_no, value, reason))
    assert got_people == sorted(want_people)
    assert got_rejects == sorted(want_rejects)
    assert {r[3] for r in want_rejects} >= {"short_line", "bad_number", "unclosed_quote"}


def test_rejected_lines_job(spark, odd, lines):
    got = raw_lines.rejected_lines(spark, odd, _out())
    assert got.columns == ["file_name", "line_no", "value", "reason"]
    assert got.count() == sum(brute.classify(v)[0] == "rejected" for _, _, v in lines)


def test_strip_quoted_commas(spark, odd, lines):
    got = sorted(tuple(r) for r in raw_lines.strip_quoted_commas(spark, odd).collect())
    assert got == sorted((f, n, brute.strip_quoted_commas(v)) for f, n, v in lines)


def test_split_fields_matches_sql(spark, odd):
    assert_same(raw_lines.split_fields(spark, odd), duck(odd), raw_lines.SPLIT_FIELDS_SQL)


def test_age_counts_strict_matches_sql(spark, odd):
    assert_same(raw_lines.age_counts_strict(spark, odd), duck(odd), raw_lines.AGE_COUNTS_STRICT_SQL)


def test_word_count_report(spark, odd):
    assert_same(reports.word_count_report(spark, odd, _out()), duck(odd), reports.WORD_COUNT_REPORT_SQL)


def test_age_team_report_is_ordered_by_text(spark, odd):
    out = _out()
    got = reports.age_team_report(spark, odd, out)
    assert_same(got, duck(odd), reports.AGE_TEAM_REPORT_SQL)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(parts) == 1
    keys = [line.split("\t")[0] for line in open(os.path.join(out, parts[0]), encoding="utf-8").read().splitlines()]
    assert keys == sorted(keys)


def _records(lines):
    for file_name, line_no, value in lines:
        line = brute.drop_cr(value)
        if line == "":
            continue
        fields, _ = brute.csv_split(line)
        yield file_name, line_no, value, fields


def test_age_count_report(spark, odd, lines):
    out = _out()
    got = _report(reports.age_count_report(spark, odd, out))
    counts, rejects = Counter(), []
    for f, n, v, fields in _records(lines):
        a = brute.get(fields, 4)
        if a == "age":
            continue
        age = brute.parse_int(a, -(2**31), 2**31 - 1)
        if age is not None:
            counts[age] += 1
        elif a is not None:
            rejects.append((f, n, v))
    assert got == sorted((str(k), str(c)) for k, c in counts.items())
    got_rejects = sorted(tuple(r) for r in reports.age_report_rejects(spark, out).collect())
    assert got_rejects == sorted(rejects)


def test_age_band_report(spark, odd, lines):
    got = _report(reports.age_band_report(spark, odd, _out()))
    counts = Counter()
    for _, _, _, fields in _records(lines):
        a = brute.get(fields, 4)
        age = None if a == "age" else brute.parse_int(a, -(2**31), 2**31 - 1)
        if age is not None:
            counts[brute.band(age)] += 1
    assert got == sorted((k, str(c)) for k, c in counts.items())


def test_category_count_report(spark, odd, lines):
    got = _report(reports.category_count_report(spark, odd, _out()))
    counts = Counter(fields[2] for _, _, _, fields in _records(lines)
                     if brute.get(fields, 2) is not None and fields[2] != "category")
    assert got == sorted((k, str(c)) for k, c in counts.items())


def test_country_report(spark, odd, lines):
    got = _report(reports.country_report(spark, odd, _out()))
    per = defaultdict(list)
    for f, n, _, fields in _records(lines):
        c = brute.get(fields, 5)
        if c is not None and c != "country":
            per[c].append(((f, n), brute.parse_int(brute.get(fields, 1)), brute.parse_dec(brute.get(fields, 24))))
    want = []
    for c, rows in per.items():
        rows.sort()
        cpi = rows[0][2] if rows[0][2] is not None else 0.0
        total = sum(w for _, w, _ in rows if w is not None)
        want.append((c, f"{brute.java_double(cpi)} {total} {len(rows)}"))
    assert got == sorted(want)


def _sector_summary(lines):
    per = defaultdict(list)
    for _, _, _, fields in _records(lines):
        w, c, p = brute.get(fields, 1), brute.get(fields, 2), brute.get(fields, 3)
        if w == "finalWorth" or c == "category" or p == "personName":
            continue
        worth = brute.parse_int(w)
        if worth is None or c is None or p is None:
            continue
        per[c].append((worth, p))
    out = {}
    for c, rows in per.items():
        total = sum(w for w, _ in rows)
        out[c] = (len(rows), total, brute.trunc_div(total, len(rows)), brute.top_name(rows))
    return out


def test_sector_summary_report(spark, odd, lines):
    got = _report(reports.sector_summary_report(spark, odd, _out()))
    want = []
    for c, (n, total, mean, top) in _sector_summary(lines).items():
        value = "   ".join(["", "0.0%", str(n), str(total), brute.java_double(mean), brute.encode(top or "")])
        want.append((brute.encode(c), value))
    assert got == sorted(want)


def test_sector_share_report(spark, odd, lines):
    out = _out()
    got = reports.sector_share_report(spark, odd, out)
    summary = _sector_summary(lines)
    decoded = sorted(((brute.encode(c).replace("_", " "), v) for c, v in summary.items()), reverse=True)
    grand = sum(v[1] for _, v in decoded)
    want = []
    for idx, (c, (n, total, mean, top)) in enumerate(decoded):
        pct = "" if grand == 0 else brute.java_double(total * 100.0 / grand) + "%"
        top_text = brute.encode(top or "").replace("_", " ")
        want.append((str(idx), "   ".join([c, pct, str(n), str(total), brute.java_double(mean), top_text])))
    assert _report(got) == sorted(want)
    parts = [p for p in os.listdir(f"{out}/shares") if p.startswith("part-")]
    assert len(parts) == 1
    keys = [int(line.split("\t")[0]) for line in open(f"{out}/shares/{parts[0]}", encoding="utf-8").read().splitlines()]
    assert keys == list(range(len(keys)))


def _saved(spark, d, folder):
    rows = spark.read.parquet(f"{d}/report_lines.parquet").where(f"folder = '{folder}'").collect()
    return [(r["file_name"], r["line_no"], r["value"]) for r in rows]


def _saved_counts(rows):
    out = []
    for f, n, v in rows:
        fs = brute.java_split_ws(v)
        if len(fs) == 2 and all(brute.INT.fullmatch(x) and " " not in x for x in fs):
            k, c = int(fs[0]), int(fs[1])
            if -(2**31) <= k < 2**31:
                out.append((f, n, k, c))
    return out


def _saved_sectors(rows):
    out = []
    for f, n, v in rows:
        fs = brute.java_split_ws(v)
        if len(fs) == 6 and brute.INT.fullmatch(fs[2]) and brute.INT.fullmatch(fs[3]) and brute.DEC.fullmatch(fs[4]) \
                and " " not in fs[2] + fs[3] + fs[4]:
            out.append((f, n, fs[0].replace("_", " "), int(fs[2]), int(fs[3]), float(fs[4]), fs[5].replace("_", " ")))
    return out


def test_read_saved_counts(spark, odd):
    got = sorted(tuple(r) for r in reports.read_saved_counts(spark, odd).collect())
    assert got == sorted(_saved_counts(_saved(spark, odd, "age_counts")))


def test_read_saved_sector_summary(spark, odd):
    got = sorted(tuple(r) for r in reports.read_saved_sector_summary(spark, odd).collect())
    assert got == sorted(_saved_sectors(_saved(spark, odd, "sector_summary")))


def test_age_band_resume(spark, odd):
    got = sorted(tuple(r) for r in reports.age_band_resume(spark, odd, _out()).collect())
    sums = Counter()
    for f, _, k, c in _saved_counts(_saved(spark, odd, "age_counts")):
        sums[(f.rsplit("/", 1)[0], brute.band(k))] += c
    assert got == sorted((r, b, c) for (r, b), c in sums.items())


def test_sector_share_resume(spark, odd):
    got = sorted(tuple(r) for r in reports.sector_share_resume(spark, odd, _out()).collect())
    runs = defaultdict(list)
    for f, n, c, cnt, total, mean, top in _saved_sectors(_saved(spark, odd, "sector_summary")):
        runs[f.rsplit("/", 1)[0]].append((c, f, n, cnt, total, mean, top))
    want = []
    for run, rows in runs.items():
        grand = sum(r[4] for r in rows)
        rows.sort(key=lambda r: (tuple(-ord(ch) for ch in r[0]) + (1,), r[1], r[2]))
        for idx, (c, _, _, cnt, total, mean, top) in enumerate(rows):
            pct = None if grand == 0 else total * 100.0 / grand
            want.append((run, idx, c, pct, cnt, total, mean, top))
    assert got == sorted(want)


def test_quote_aware_split_agrees_with_python_csv(spark, odd):
    import csv

    from pyspark.sql import functions as F

    from richlens.functions.csv import csv_fields, has_unclosed_quote
    from richlens.functions.text import drop_final_cr

    lines = spark.read.parquet(f"{odd}/rich_list_lines.parquet")
    line = drop_final_cr(F.col("value"))
    rows = lines.select(line.alias("line"), csv_fields(line).alias("f"), has_unclosed_quote(line).alias("open")).collect()
    checked = 0
    for r in rows:
        if r["open"] or r["line"] == "":
            continue
        expected = [x if x != "" else None for x in next(csv.reader([r["line"]]))]
        assert list(r["f"]) == expected, r["line"]
        checked += 1
    assert checked > 1000


def test_csv_file_reader_agrees_with_line_ingestion(spark, odd):
    from richlens.sources.lines import classify_list_lines, read_people_csv

    lines = spark.read.parquet(f"{odd}/rich_list_lines.parquet")
    accepted = classify_list_lines(lines).where("outcome = 'accepted'").collect()
    folder = tempfile.mkdtemp(prefix="richlens-csv-")
    with open(os.path.join(folder, "people.csv"), "w", encoding="utf-8") as fh:
        fh.write("".join(r["value"].rstrip("\r") + "\n" for r in accepted))
    cols = ["person_id", "final_worth", "category", "person_name", "age", "country", "cpi_country"]
    from_lines = normalise([tuple(r[c] for c in cols) for r in accepted])
    from_files = normalise([tuple(r[c] for c in cols) for r in read_people_csv(spark, folder).collect()])
    assert from_files == from_lines


@pytest.mark.parametrize("job,sql", [
    (reports.read_saved_counts, reports.READ_SAVED_COUNTS_SQL),
    (reports.read_saved_sector_summary, reports.READ_SAVED_SECTOR_SUMMARY_SQL),
    (reports.age_band_resume, reports.AGE_BAND_RESUME_SQL),
    (reports.sector_share_resume, reports.SECTOR_SHARE_RESUME_SQL),
], ids=["read_saved_counts", "read_saved_sector_summary", "age_band_resume", "sector_share_resume"])
def test_saved_report_jobs_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("job,sql", [
    (raw_lines.ingest_rich_list_csv, raw_lines.INGEST_RICH_LIST_CSV_SQL),
    (raw_lines.strip_quoted_commas, raw_lines.STRIP_QUOTED_COMMAS_SQL),
    (raw_lines.rejected_lines, raw_lines.REJECTED_LINES_SQL),
    (reports.category_count_report, reports.CATEGORY_COUNT_REPORT_SQL),
    (reports.country_report, reports.COUNTRY_REPORT_SQL),
    (reports.age_count_report, reports.AGE_COUNT_REPORT_SQL),
    (reports.age_band_report, reports.AGE_BAND_REPORT_SQL),
    (reports.sector_summary_report, reports.SECTOR_SUMMARY_REPORT_SQL),
    (reports.sector_share_report, reports.SECTOR_SHARE_REPORT_SQL),
], ids=["ingest", "strip_quoted_commas", "rejected", "category_report", "country_report", "age_report", "band_report",
        "summary_report", "share_report"])
def test_line_jobs_match_sql(spark, odd, job, sql):
    df = job(spark, odd) if job is raw_lines.strip_quoted_commas else job(spark, odd, out_dir=_out())
    assert_same(df, duck(odd), sql)


def test_rich_sectors_survive_the_saved_summary(spark, tmp_path):
    # made-up list lines: one mean above ten million, names with a tab and a line separator
    line = lambda k, worth, sector, name: ",".join([str(k), str(worth), sector, name, "50", "Peru", *[""] * 18, "1.0", "", "", "x"])
    rows = [("a.csv", 1, line(1, 40_000_000, "Tech", "Ann Bo")), ("a.csv", 2, line(2, 5000, "Food", "Cy\u0085Di"))]
    spark.createDataFrame(rows, "file_name string, line_no bigint, value string").write.parquet(str(tmp_path / "rich_list_lines.parquet"))
    shares = {r["key"]: r["value"] for r in reports.sector_share_report(spark, str(tmp_path)).collect()}
    assert len(shares) == 2 and any("Tech" in v and "4.0E7" in v for v in shares.values())
    summary = {r["key"]: r["value"] for r in reports.sector_summary_report(spark, str(tmp_path)).collect()}
    assert summary["Tech"].split()[2] == "40000000" and all(summary.values())


def test_reports_are_cut_at_the_last_tab(spark, tmp_path):
    spark.createDataFrame([("a\tb c\t1 2",)], "value string").write.text(str(tmp_path / "report"))
    assert saved.read_key_value_report(spark, str(tmp_path / "report")).first() == ("a\tb c", "1 2")


def test_accepted_rows_keep_no_raw_text(spark, odd, tmp_path):
    out = raw_lines.ingest_list_lines(spark.read.parquet(f"{odd}/rich_list_lines.parquet"), str(tmp_path / "ingested"))
    table = spark.read.parquet(out)
    assert table.where("outcome <> 'rejected' AND value IS NOT NULL").isEmpty() and table.where("outcome = 'rejected' AND value IS NULL").isEmpty()
