"""Streaming jobs: the final result equals the batch job's, and a stop and
restart between landed files neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from richlens.plans import feed, people, raw_lines, text
from richlens.streaming import jobs
from tests.comparing import assert_same, duck, normalise


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def _landing(spark, src_dir, name, parts):
    """A folder where ``name`` arrives as ``parts`` files in stored order: the
    first as ``<name>.parquet``, the rest beside it."""
    land = tempfile.mkdtemp(prefix="richlens-land-")
    staged = os.path.join(land, "_staged")
    spark.read.parquet(f"{src_dir}/{name}.parquet").coalesce(1).write.parquet(staged)
    df = spark.read.parquet(staged)
    chunks = df.randomSplit([1.0] * parts, seed=3) if parts > 1 else [df]
    files = []
    for i, chunk in enumerate(chunks):
        d = os.path.join(land, f"_chunk{i}")
        chunk.coalesce(1).write.parquet(d)
        files.append([os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet")][0])
    return land, files


def _land(land, name, files, i):
    target = f"{name}.parquet" if i == 0 else f"{name}.parquet.{i:04d}"
    shutil.copy(files[i], os.path.join(land, target))


CASES = [
    ("bio_notes", jobs.stream_word_count, text.word_count),
    ("rich_list", jobs.stream_sector_summary, people.sector_summary),
    ("rich_list", jobs.stream_country_summary, people.country_summary),
    ("worth_updates", jobs.stream_latest_worth, feed.latest_worth),
    ("worth_updates", jobs.stream_dedupe_updates, feed.dedupe_worth_updates),
    ("worth_updates", jobs.stream_late_alerts, feed.late_updates),
    ("rich_list_lines", jobs.stream_ingest_lines, raw_lines.ingest_rich_list_csv),
]


@pytest.mark.parametrize("name,stream_job,batch_job", CASES, ids=[c[1].__name__ for c in CASES])
def test_restart_gives_batch_result(spark, odd, name, stream_job, batch_job):
    land, files = _landing(spark, odd, name, 3)
    out = os.path.join(tempfile.mkdtemp(prefix="richlens-out-"), "out")
    _land(land, name, files, 0)
    stream_job(spark, land, out_dir=out, max_files_per_trigger=1)
    _land(land, name, files, 1)
    _land(land, name, files, 2)
    got = stream_job(spark, land, out_dir=out, max_files_per_trigger=1)
    assert _rows(got) == _rows(batch_job(spark, odd))


def test_running_result_survives_a_stop_while_folding(spark, odd, monkeypatch):
    land, files = _landing(spark, odd, "rich_list", 7)
    out = os.path.join(tempfile.mkdtemp(prefix="richlens-out-"), "out")
    for i in range(7):
        _land(land, "rich_list", files, i)
    monkeypatch.setattr(jobs.run_updates, "__defaults__", (2,))
    record = jobs._record_fold

    def stop_at_second_fold(session, folder, batch_id):
        if batch_id == 3:
            raise RuntimeError("stopped for the test")
        record(session, folder, batch_id)

    monkeypatch.setattr(jobs, "_record_fold", stop_at_second_fold)
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.stream_country_summary(spark, land, out_dir=out, max_files_per_trigger=1)
    assert jobs.current_rows(spark, out, ["country"]).count() > 0
    monkeypatch.setattr(jobs, "_record_fold", record)
    got = jobs.stream_country_summary(spark, land, out_dir=out, max_files_per_trigger=1)
    assert _rows(got) == _rows(people.country_summary(spark, odd))
    assert max(r["upto"] for r in spark.read.parquet(f"{out}/folds").collect()) == 5


def test_late_arrivals_never_raise_a_final_hour(spark, odd):
    land, files = _landing(spark, odd, "worth_updates", 3)
    for i in range(3):
        _land(land, "worth_updates", files, i)
    rows = jobs.stream_hourly_update_counts(spark, land, max_files_per_trigger=1).collect()
    batch = {r["hour"]: r["n_updates"] for r in feed.hourly_update_counts(spark, odd).collect()}
    assert rows and len({r["hour"] for r in rows}) == len(rows)
    assert all(r["n_updates"] <= batch[r["hour"]] for r in rows)
    # Messages are dealt to the three files at random, so most hours of later files come too late.
    assert any(r["n_updates"] < batch[r["hour"]] for r in rows)


def test_hourly_counts_are_final_hours(spark, odd):
    got = jobs.stream_hourly_update_counts(spark, odd)
    batch = {r["hour"]: (r["n_updates"], r["n_persons"]) for r in feed.hourly_update_counts(spark, odd).collect()}
    rows = got.collect()
    assert rows
    matching = sum(1 for r in rows if batch.get(r["hour"]) == (r["n_updates"], r["n_persons"]))
    assert matching >= 0.95 * len(rows)
    assert all(r["hour"] in batch for r in rows)


def test_hourly_state_grows_with_hours_not_messages(spark, tmp_path):
    """600 messages of 200 persons in two hours, each delivered twice, and one a month later that makes the hours final."""
    rows = [(k, k % 200, k % 2 * 3600 + k) for k in range(600)] * 2 + [(600, 1, 2_592_000)]
    spark.createDataFrame(rows, "update_id bigint, person_id bigint, s int") \
        .selectExpr("update_id", "person_id", "timestamp_seconds(1767225600 + s) AS observed_at").write.parquet(f"{tmp_path}/worth_updates.parquet")
    got = jobs.stream_hourly_update_counts(spark, str(tmp_path), out_dir=f"{tmp_path}/out").orderBy("hour").collect()
    assert [(r["n_updates"], r["n_persons"]) for r in got] == [(300, 100), (300, 100)]
    checkpoint = f"{tmp_path}/out/checkpoint"
    operators = [r["operatorId"] for r in spark.read.format("state-metadata").load(checkpoint).collect()]
    held = [spark.read.format("statestore").option("batchId", 0).option("operatorId", k).load(checkpoint).count() for k in operators]
    assert 0 < sum(held) <= 3 * jobs.PERSON_SHARES


def test_bounded_dedupe_state_keeps_each_message_once(spark, odd):
    got = jobs.stream_dedupe_updates(spark, odd, within="1 day")
    ids = [r["update_id"] for r in got.select("update_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r["update_id"] for r in feed.dedupe_worth_updates_of(
        spark.read.parquet(f"{odd}/worth_updates.parquet")).select("update_id").collect()}


@pytest.mark.parametrize("job,sql", [
    (jobs.stream_word_count, text.WORD_COUNT_SQL),
    (jobs.stream_sector_summary, people.SECTOR_SUMMARY_SQL),
    (jobs.stream_country_summary, people.COUNTRY_SUMMARY_SQL),
    (jobs.stream_dedupe_updates, feed.DEDUPE_WORTH_UPDATES_SQL),
    (jobs.stream_latest_worth, feed.LATEST_WORTH_SQL),
    (jobs.stream_late_alerts, feed.LATE_UPDATES_SQL),
], ids=["word_count", "sector_summary", "country_summary", "dedupe", "latest_worth", "late_alerts"])
def test_final_stream_results_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_tables_stored_as_folders_stream_too(spark, odd):
    folder = tempfile.mkdtemp(prefix="richlens-folder-")
    spark.read.parquet(f"{odd}/rich_list.parquet").repartition(3).write.parquet(os.path.join(folder, "rich_list.parquet"))
    got = jobs.stream_sector_summary(spark, folder, max_files_per_trigger=1)
    assert _rows(got) == _rows(people.sector_summary(spark, odd))
