"""Landed-file loaders and streaming counters survive a restart and match the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickmart.operators import marts
from clickmart.operators.quality import dedupe_events, rejection_reason
from clickmart.plans import stream_jobs
from clickmart.plans.common import Tables
from tests.compare import normalise
from tests.fixtures import raw_events


def _land(spark, base: str, landing: str, parts: list[tuple[str, str | None]]):
    """Split raw_events by ingested_at into landed files (these are test inputs)."""
    raw = Tables(spark, base).raw_events
    for i, (lo, hi) in enumerate(parts):
        cond = F.col("ingested_at") >= F.lit(lo).cast("timestamp_ntz")
        if hi:
            cond &= F.col("ingested_at") < F.lit(hi).cast("timestamp_ntz")
        raw.where(cond).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(landing, f"part{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(landing, f"part{i}", src), os.path.join(landing, f"raw_events_{i:03d}.parquet"))


PARTS = [("2000-01-01", "2026-04-01"), ("2026-04-01", "2026-05-01"), ("2026-05-01", None)]


@pytest.fixture
def landing(spark, sf001):
    d = tempfile.mkdtemp(prefix="clickmart-landing-")
    _land(spark, sf001, d, PARTS)
    return d


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_ingest_restart_loads_each_file_once(spark, sf001, landing):
    out = tempfile.mkdtemp(prefix="clickmart-ingest-")
    hidden = os.path.join(landing, "raw_events_002.parquet")
    os.rename(hidden, hidden + ".later")
    first = stream_jobs.ingest_raw_event_batches(spark, landing, out).count()
    os.rename(hidden + ".later", hidden)
    again = stream_jobs.ingest_raw_event_batches(spark, landing, out)
    rerun = stream_jobs.ingest_raw_event_batches(spark, landing, out)
    raw = Tables(spark, sf001).raw_events
    valid = raw.where(rejection_reason().isNull())
    assert first < again.count() == valid.count() == rerun.count()
    assert _rows(again) == _rows(valid)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.count() + again.count() == raw.count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_backfilled_files_keep_their_old_times(spark, sf0001, tmp_path):
    raw = Tables(spark, sf0001).raw_events.where(rejection_reason().isNull())
    (tmp_path / "in").mkdir()
    for n in range(2):
        raw.where(F.crc32("event_id") % 2 == n).coalesce(1).write.parquet(f"{tmp_path}/part{n}")
        landed = tmp_path / "in" / f"raw_events_{n}.parquet"
        next((tmp_path / f"part{n}").glob("*.parquet")).rename(landed)
        weeks_ago = landed.stat().st_mtime - n * 40 * 86400
        os.utime(landed, (weeks_ago, weeks_ago))
        got = stream_jobs.ingest_raw_event_batches(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert got.count() == raw.count()


def test_stream_dedupe_matches_batch(spark, sf001, landing):
    out = tempfile.mkdtemp(prefix="clickmart-dedupe-")
    got = stream_jobs.stream_ingest_raw_events(spark, landing, out)
    raw = Tables(spark, sf001).raw_events
    want = dedupe_events(raw.where(rejection_reason().isNull()))
    assert _rows(got) == _rows(want)
    again = stream_jobs.stream_ingest_raw_events(spark, landing, out)
    assert again.count() == want.count()


def test_stream_dashboard_counts_match_mart(spark, sf001, landing):
    out = tempfile.mkdtemp(prefix="clickmart-counts-")
    got = stream_jobs.stream_daily_dashboard_counts(spark, landing, out)
    realty = Tables(spark, sf001).raw_events.where(F.col("section") == "realty")
    want = marts.daily_metrics_mart(realty).drop("day_of_week", "is_weekend", "n_unique_users")
    assert _rows(got) == _rows(want.select(*got.columns))


def test_stream_monitor_matches_mart(spark, sf001, landing):
    from clickmart.plans import experiment_jobs
    out = tempfile.mkdtemp(prefix="clickmart-monitor-")
    got = {(r.experiment_id, r.experiment_group): r for r in
           stream_jobs.stream_experiment_monitor(spark, landing, out, tables_dir=sf001).collect()}
    # The monitor counts rows under each row's arm, the mart under the user's first arm;
    # with no cross-id conflicts at this scale the totals agree.
    ratio = {(r.experiment_id, r.experiment_group): r for r in experiment_jobs.ratio_metrics(spark, sf001).collect()}
    assert got.keys() == ratio.keys()
    for k, r in ratio.items():
        assert (got[k].n_page_views, got[k].n_clicks, got[k].n_contacts) == (r.page_views, r.clicks, r.contacts)


def test_stream_active_users_within_error(spark, sf001, landing):
    from clickmart.plans import dashboard_jobs
    out = tempfile.mkdtemp(prefix="clickmart-dau-")
    got = {(r.section, r.event_date): r.dau_est for r in stream_jobs.stream_active_users_approx(spark, landing, out).collect()}
    exact = {(r.section, r.event_date): r.dau for r in dashboard_jobs.active_users(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_stream_dedupe_keeps_a_first_arrival_on_odd_rows(spark, odd):
    """On tables with repeated keys, every kept row is a least copy of its event_id by
    (ingested_at, event_timestamp, session_id, event_type) among the valid rows."""
    from pyspark.sql import Window

    out = tempfile.mkdtemp(prefix="clickmart-dedupe-odd-")
    got = stream_jobs.stream_ingest_raw_events(spark, odd, out)
    valid = Tables(spark, odd).raw_events.where(rejection_reason().isNull())
    order = ["ingested_at", "event_timestamp", "session_id", "event_type"]
    least = valid.withColumn("_r", F.rank().over(Window.partitionBy("event_id").orderBy(*order))) \
        .where(F.col("_r") == 1).drop("_r")
    assert got.count() == valid.select("event_id").distinct().count()
    assert got.select("event_id").distinct().count() == got.count()
    assert got.exceptAll(least).count() == 0


@pytest.mark.parametrize("job", ["stream_daily_dashboard_counts", "stream_active_users_approx", "stream_experiment_monitor"])
def test_counters_resume_after_a_stop(spark, sf001, landing, job):
    out = tempfile.mkdtemp(prefix="clickmart-resume-")
    kwargs = {"tables_dir": sf001} if job == "stream_experiment_monitor" else {}
    last = os.path.join(landing, "raw_events_002.parquet")
    os.rename(last, last + ".later")
    first = getattr(stream_jobs, job)(spark, landing, out, **kwargs)
    first_rows = _rows(first)
    os.rename(last + ".later", last)
    resumed = _rows(getattr(stream_jobs, job)(spark, landing, out, **kwargs))
    fresh = _rows(getattr(stream_jobs, job)(spark, landing, tempfile.mkdtemp(prefix="clickmart-fresh-"), **kwargs))
    assert resumed == fresh and resumed != first_rows


@pytest.mark.parametrize("partitions", [[], ["section"], ["section", "event_type"]])
def test_events_stored_as_a_folder(spark, sf0001, tmp_path, partitions):
    raw = Tables(spark, sf0001).raw_events
    writer = raw.repartition(3, F.rand(1)).write
    (writer.partitionBy(*partitions) if partitions else writer).parquet(f"{tmp_path}/raw_events.parquet")
    valid = raw.where(rejection_reason().isNull())
    assert _rows(stream_jobs.ingest_raw_event_batches(spark, str(tmp_path))) == _rows(valid)
    assert _rows(stream_jobs.stream_ingest_raw_events(spark, str(tmp_path))) == _rows(dedupe_events(valid))


def test_no_landed_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_events"):
        stream_jobs.ingest_raw_event_batches(spark, str(tmp_path))


def test_copies_in_any_order_over_many_batches(spark, sf0001, tmp_path, monkeypatch):
    """Copies of an event spread over files at random, loaded over restarts and merges."""
    monkeypatch.setattr("clickmart.streaming.sources.MERGE_AFTER", 2)
    raw = Tables(spark, sf0001).raw_events
    late = raw.withColumn("ingested_at", F.expr("ingested_at + INTERVAL 3 DAYS"))
    rows = raw.unionByName(late).withColumn("_file", F.floor(F.rand(3) * 5)).cache()
    (tmp_path / "in").mkdir()
    for n in range(5):
        rows.where(F.col("_file") == n).drop("_file").write.parquet(f"{tmp_path}/in/raw_events_{n}.parquet")
        got = stream_jobs.stream_ingest_raw_events(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert _rows(got) == _rows(dedupe_events(raw.where(rejection_reason().isNull())))
    assert len(list((tmp_path / "out" / "events" / "merged").glob("_batch=*"))) == 2


def test_first_load_is_deduplicated_once(spark, sf0001, tmp_path, capsys):
    """The stored rows of a first load are distinct, so reading them shuffles nothing."""
    raw = Tables(spark, sf0001).raw_events
    late = raw.withColumn("ingested_at", F.expr("ingested_at + INTERVAL 3 DAYS"))
    late.unionByName(raw).write.parquet(f"{tmp_path}/in/raw_events_0.parquet")
    want = _rows(dedupe_events(raw.where(rejection_reason().isNull())))
    first = stream_jobs.stream_ingest_raw_events(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    first.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert _rows(first) == want
    late.write.parquet(f"{tmp_path}/in/raw_events_1.parquet")
    assert _rows(stream_jobs.stream_ingest_raw_events(spark, f"{tmp_path}/in", f"{tmp_path}/out")) == want


def test_event_history_takes_in_late_rows(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    t.sessions.write.parquet(f"{tmp_path}/in/sessions.parquet")
    late = F.crc32("event_id") % 5 == 0
    t.raw_events.where(~late).write.parquet(f"{tmp_path}/in/raw_events.parquet")
    first = stream_jobs.load_event_history(spark, f"{tmp_path}/in", f"{tmp_path}/out").count()
    # Late events of one batch only: the files of all others stay as they are.
    batch = "event_timestamp >= '2026-04-01' AND event_timestamp < '2026-04-11'"
    added = t.raw_events.where(late).where(batch)
    added.write.mode("append").parquet(f"{tmp_path}/in/raw_events.parquet")
    before = set((tmp_path / "out").glob("batch_start=*/*.parquet"))
    got = stream_jobs.load_event_history(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert got.count() == first + added.count() > first
    assert _rows(got) == _rows(stream_jobs.load_event_history(spark, f"{tmp_path}/in", f"{tmp_path}/fresh"))
    changed = before ^ set((tmp_path / "out").glob("batch_start=*/*.parquet"))
    assert {p.parent.name for p in changed} == {"batch_start=2026-04-01"}


def test_event_history_goes_on_after_a_stop(spark, sf0001, tmp_path):
    from clickmart.operators.staging import sessions_to_events

    t = Tables(spark, sf0001)
    whole = stream_jobs.load_event_history(spark, sf0001, f"{tmp_path}/out")
    want = t.raw_events.select("event_id").unionByName(sessions_to_events(t.sessions).select("event_id"))
    assert _rows(whole.select("event_id")) == _rows(want)
    off = whole.where(F.abs(F.datediff(F.to_date("event_timestamp"), "batch_start") - 4.5) > 4.5)
    assert off.count() == 0 and whole.where("datediff(batch_start, DATE '2026-03-02') % 10 != 0").count() == 0
    loaded = _rows(whole)
    first = sorted((tmp_path / "out").glob("batch_start=*"))[0]
    first.rename(tmp_path / "taken out")  # as if the run had stopped before this batch
    assert _rows(stream_jobs.load_event_history(spark, sf0001, f"{tmp_path}/out")) == loaded


def test_event_history_keeps_finished_batches(spark, sf0001, tmp_path, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    whole = stream_jobs.load_event_history(spark, sf0001, f"{tmp_path}/whole")
    write, left = DataFrameWriter.parquet, [3]

    def stops(self, path, *more):
        left[0] -= 1
        if left[0] < 0:
            raise RuntimeError("made up for the test")
        write(self, path, *more)

    monkeypatch.setattr(DataFrameWriter, "parquet", stops)
    with pytest.raises(RuntimeError):
        stream_jobs.load_event_history(spark, sf0001, f"{tmp_path}/out", rows_per_commit=1)
    first = {p: p.stat().st_mtime_ns for p in (tmp_path / "out").glob("batch_start=*/*.parquet")}
    assert len({p.parent for p in first}) == 3
    left[0] = 10**6
    again = stream_jobs.load_event_history(spark, sf0001, f"{tmp_path}/out", rows_per_commit=1)
    assert all(p.stat().st_mtime_ns == t for p, t in first.items()) and _rows(again) == _rows(whole)


def test_visits_with_late_events_and_restarts(spark, sf001, tmp_path):
    from clickmart.sources.storage import stored_table

    whole = stream_jobs.stream_visits(spark, sf001, f"{tmp_path}/whole")
    (tmp_path / "in").mkdir()
    _land(spark, sf001, f"{tmp_path}/in", PARTS[::-1])  # the oldest events land last
    files = sorted((tmp_path / "in").glob("raw_events_*.parquet"))
    for f in files[1:]:
        f.rename(f"{f}.later")
    seen = []
    for f in files:
        if not f.exists():
            (tmp_path / "in" / f"{f.name}.later").rename(f)
        seen.append(_rows(stream_jobs.stream_visits(spark, f"{tmp_path}/in", f"{tmp_path}/out")))
    assert len(seen[0]) < len(seen[2]) and seen[2] == _rows(whole)
    assert _rows(stream_jobs.stream_visits(spark, f"{tmp_path}/in", f"{tmp_path}/out")) == seen[2]
    ended = stored_table(spark, "visits")
    assert len(seen[2]) - 50 < ended.count() and not set(_rows(ended)) - set(seen[2])


def test_pauses_between_visits(spark):
    from clickmart.streaming.visits import half_hours, visits_from_half_hours

    times = ["10:29:00", "10:59:00", "11:29:00.5", "11:31:00", "12:01:00.000001"]
    events = raw_events(spark, [dict(event_timestamp=f"2026-04-01 {t}", event_type="page_view", cookie_id="c", event_id=t[:5]) for t in times * 2])
    got = [(str(r.visit_start.time()), r.n_events, r.ended) for r in visits_from_half_hours(half_hours(events)).orderBy("visit_start").collect()]
    assert got == [("10:29:00", 2, True), ("11:29:00.500000", 2, True), ("12:01:00.000001", 1, False)]
