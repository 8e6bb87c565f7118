"""Streaming jobs: final state equals the batch answer, across restarts."""

import datetime as dt
import os

from carelake.jobs import streams as J
from carelake.session import run_folder
from carelake.sources.raw import PAYMENT_COLUMNS, read_raw
from carelake.streaming import event_first_seen, expected, file_load, payment_load_counts
from tests.oracle import assert_same


def test_stream_results_match_duckdb(spark, odd):
    assert_same(J.stream_event_first_seen(spark, odd), odd, expected.STREAM_EVENT_FIRST_SEEN)
    assert_same(J.stream_payment_load_counts(spark, odd), odd, expected.STREAM_PAYMENT_LOAD_COUNTS)


def test_restart_and_replay_do_not_double_count(spark, odd):
    events = read_raw(spark, odd, "event_rows")
    payments = read_raw(spark, odd, "payment_rows")
    inbox = run_folder(spark, "inbox")
    state_e, state_p = run_folder(spark, "state-e"), run_folder(spark, "state-p")
    # Arrival in three drops, in an order unrelated to load time.
    drops = events.randomSplit([0.3, 0.3, 0.4], seed=5)
    pdrops = payments.randomSplit([0.5, 0.5], seed=5)
    for i, drop in enumerate(drops):
        drop.write.parquet(f"{inbox}/events/drop={i}")
        event_first_seen.run(spark, f"{inbox}/events/*", state_e)
    for i, drop in enumerate(pdrops):
        drop.write.parquet(f"{inbox}/payments/drop={i}")
        payment_load_counts.run(spark, f"{inbox}/payments/*", state_p)
    payment_load_counts.run(spark, f"{inbox}/payments/*", state_p)
    event_first_seen.run(spark, f"{inbox}/events/*", state_e)
    assert_same(event_first_seen.current(spark, state_e), odd, expected.STREAM_EVENT_FIRST_SEEN)
    assert_same(payment_load_counts.current(spark, state_p), odd, expected.STREAM_PAYMENT_LOAD_COUNTS)


def test_incremental_file_load_skips_relanded_paths(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    landed = spark.read.parquet(f"{root}/landed_files.parquet")
    state = run_folder(spark, "file-load")
    inbox = run_folder(spark, "landing-inbox")
    times = sorted({r.landed_at for r in landed.select("landed_at").distinct().collect()})
    for i, t in enumerate(times):
        landed.where(landed.landed_at == t).write.parquet(f"{inbox}/arrival={i:04d}")
        file_load.run(spark, f"{inbox}/*", state)
    file_load.run(spark, f"{inbox}/*", state)
    rows = {r.file_path: r for r in file_load.loaded(spark, state).collect()}
    firsts = {r.file_path: r.first for r in landed.groupBy("file_path").agg({"landed_at": "min"})
              .withColumnRenamed("min(landed_at)", "first").collect()}
    assert {p: r.landed_at for p, r in rows.items()} == firsts
    assert len(rows) == len(firsts)
    relanded = landed.groupBy("file_path").count().where("count > 1").count()
    assert file_load.skipped(spark, state).count() >= relanded


def test_incremental_load_keeps_the_earliest_landing_in_any_order(spark):
    # Made-up files: one path lands three times and arrives in the order 2, 3, 1.
    def landing(day, lines):
        head = ",".join(PAYMENT_COLUMNS)
        content = "\n".join([head, *[",".join([line] * 16) for line in lines]]).encode()
        return ("p/a.csv", "payments", "csv", dt.date(2024, 1, 1), dt.datetime(2024, 1, day), content)

    inbox, state = run_folder(spark, "inbox"), run_folder(spark, "file-load")
    for i, landed in enumerate([landing(2, "bb"), landing(3, "ccc"), landing(1, "a")]):
        spark.createDataFrame([landed], file_load.LANDED_SCHEMA).write.parquet(f"{inbox}/arrival={i}")
        file_load.run(spark, f"{inbox}/*", state)
    assert [tuple(r) for r in file_load.loaded(spark, state).collect()] == [("p/a.csv", "payments", dt.datetime(2024, 1, 1), 1)]
    rows = file_load.raw_rows(spark, state, "payment_rows").collect()
    assert [(r.record_id, r.program_year, r._source_file) for r in rows] == [("a", "a", "p/a.csv")]
    assert [r.landed_at.day for r in file_load.skipped(spark, state).collect()] == [3]


def test_files_dropped_into_a_folder_load_once(spark, tmp_path):
    # Made-up files; the last run finds one new file and one written again.
    def drop(name, lines, when):
        path = tmp_path / "area" / "payments" / "run_date=2024-01-01" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join([",".join(PAYMENT_COLUMNS), *[",".join([line] * 16) for line in lines]]))
        os.utime(path, (when, when))

    area, state = str(tmp_path / "area"), run_folder(spark, "folder-load")
    drop("a.csv", ["1", "2"], 1_700_000_000)
    drop("b/c.csv", ["3"], 1_700_000_000)
    (tmp_path / "area" / "notes.txt").write_text("not landed")
    file_load.run_folder_source(spark, area, state)
    file_load.run_folder_source(spark, area, state)
    counts = lambda: {r.file_path: r.rows_loaded for r in file_load.loaded(spark, state).collect()}
    assert counts() == {"a.csv": 2, "b/c.csv": 1}
    drop("a.csv", ["9"] * 5, 1_700_000_900)
    drop("d.csv", ["4"], 1_700_000_900)
    file_load.run_folder_source(spark, area, state)
    assert counts() == {"a.csv": 2, "b/c.csv": 1, "d.csv": 1}
    assert sorted(r.record_id for r in file_load.raw_rows(spark, state, "payment_rows").collect()) == ["1", "2", "3", "4"]
