"""Streaming jobs: files arriving over time, restarts and replayed batches."""

import datetime as dt
import os

import pytest

from lakecurate import schema as S
from lakecurate.operators import cdc, gold
from lakecurate.streaming import changes as stream
from lakecurate.streaming import csv_ingest, gold_upkeep, incremental, state
from lakecurate.streaming.batches import complete_batches, read_batches, write_batch
from made_up_rows import change_row

WAVES = [
    [
        change_row(1, "I", "2024-01-01 00:00:00", 1, file="a"),
        change_row(2, "I", "2024-01-01 01:00:00", 2, file="a"),
        change_row(3, "U", "2024-01-01 02:00:00", 1, file="a", name="ANA 2"),
    ],
    [
        change_row(5, "D", "2024-01-02 00:00:00", 2, file="b"),
        change_row(3, "U", "2024-01-01 02:00:00", 1, ingest="2024-01-02 00:10:00", file="b", name="ANA 2"),
    ],
    [
        # an older update of the deleted key, landing after the delete
        change_row(4, "U", "2024-01-01 03:00:00", 2, ingest="2024-01-03 00:00:00", file="c"),
        change_row(6, "I", "2024-01-03 00:00:00", 3, ingest="2024-01-03 00:00:01", file="c"),
    ],
]


def land(spark, landing, i):
    spark.createDataFrame(WAVES[i], S.CDC_SCHEMA).coalesce(1).write.parquet(f"{landing}/w{i}")


def all_rows():
    return [r for wave in WAVES for r in wave]


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_current_state_survives_restarts_and_replays(spark, tmp_path):
    landing, path, ck = str(tmp_path / "land"), str(tmp_path / "state"), str(tmp_path / "ck")
    for i in range(len(WAVES)):
        land(spark, landing, i)
        stream.run_current_state(spark, landing, path, ck, files_per_batch=1)
    expected = sorted_rows(cdc.live_state(spark.createDataFrame(all_rows(), S.CDC_SCHEMA)))
    assert sorted_rows(stream.live_from_state(stream.latest_state(spark, path))) == expected
    # Forget the last commit: the next start replays that batch.
    commits = tmp_path / "ck" / "commits"
    last = max(int(p) for p in os.listdir(commits) if p.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)
    stream.run_current_state(spark, landing, path, ck, files_per_batch=1)
    assert sorted_rows(stream.live_from_state(stream.latest_state(spark, path))) == expected
    assert {r[S.KEY] for r in stream.live_from_state(stream.latest_state(spark, path)).collect()} == {1, 3}


def test_event_counts_ignore_redeliveries(spark, tmp_path):
    landing = str(tmp_path / "land")
    for i in range(len(WAVES)):
        land(spark, landing, i)
        stream.run_current_state(
            spark, landing, str(tmp_path / "state"), str(tmp_path / "ck"), files_per_batch=1,
            ledger_root=str(tmp_path / "ledger"),
        )
    counts = {r[S.KEY]: r["num_eventos"] for r in stream.latest_state(spark, str(tmp_path / "state")).collect()}
    assert counts == {1: 2, 2: 3, 3: 1}


def test_a_batch_stores_only_its_own_keys_and_the_state_can_be_rewritten(spark, tmp_path):
    landing, path, moved, ck = (str(tmp_path / name) for name in ("land", "state", "moved", "ck"))
    for i in range(2):
        land(spark, landing, i)
        stream.run_current_state(spark, landing, path, ck)
    first = sorted((tmp_path / "state" / "lote=0").iterdir())
    state.rewrite_state(spark, path, moved)
    land(spark, landing, 2)
    stream.run_current_state(spark, landing, moved, ck)
    rows = read_batches(spark, moved, state.STATE_SCHEMA).collect()
    assert {n: sorted(r[S.KEY] for r in rows if r["lote"] == n) for n in (1, 2)} == {1: [1, 2], 2: [2, 3]}
    assert sorted((tmp_path / "state" / "lote=0").iterdir()) == first
    expected = sorted_rows(cdc.live_state(spark.createDataFrame(all_rows(), S.CDC_SCHEMA)))
    assert sorted_rows(stream.live_from_state(stream.latest_state(spark, moved))) == expected


def test_state_after_each_batch(spark, tmp_path):
    landing, path = str(tmp_path / "land"), str(tmp_path / "state")
    for i in range(len(WAVES)):
        land(spark, landing, i)
        stream.run_current_state(spark, landing, path, str(tmp_path / "ck"))
    rows = state.state_after_batches(spark, path).orderBy("lote").collect()
    assert [tuple(r)[:4] for r in rows] == [(0, 2, 2, 0), (1, 2, 1, 1), (2, 3, 2, 1)]
    assert rows[2]["ultimo_commit_ts"] == dt.datetime(2024, 1, 3)


def full_load(spark, keys):
    image = change_row(0, "I", "2023-12-31 00:00:00", 0)[7:]
    columns = ["source_table string", *(f"{f.name} {f.dataType.simpleString()}" for f in S.CUSTOMER_SCHEMA), "snapshot_ts timestamp"]
    return spark.createDataFrame([("clientes_pf", key, *image, dt.datetime(2023, 12, 31)) for key in keys], ", ".join(columns))


def rebuilt_gold(snapshot, landed, day):
    view = gold.gold_customer_view(snapshot, landed, day)
    return sorted_rows(view), sorted_rows(gold.gold_metrics(view))


def stored_gold(spark, root):
    return sorted_rows(gold_upkeep.current_customers(spark, root)), sorted_rows(gold_upkeep.current_metrics(spark, root))


def test_silver_and_gold_follow_the_full_load_and_each_batch(spark, tmp_path):
    snapshot, landing, root, day = full_load(spark, (1, 9)), tmp_path / "land", str(tmp_path / "lake"), dt.date(2025, 1, 1)
    landing.mkdir()

    def run():
        incremental.incremental_silver_job(
            spark, str(landing), f"{root}/silver", str(tmp_path / "ck"), snapshot, gold_root=f"{root}/gold", as_of=day
        )
        return {r[S.KEY] for r in incremental.current_silver(spark, f"{root}/silver").collect()}

    assert run() == {1, 9}
    assert stored_gold(spark, f"{root}/gold") == rebuilt_gold(snapshot, spark.createDataFrame([], S.CDC_SCHEMA), day)
    for i, live in enumerate([{1, 2, 9}, {1, 9}, {1, 3, 9}]):
        land(spark, str(landing), i)
        landed = spark.createDataFrame([r for wave in WAVES[: i + 1] for r in wave], S.CDC_SCHEMA)
        assert run() == live
        assert stored_gold(spark, f"{root}/gold") == rebuilt_gold(snapshot, landed, day)


def test_a_day_rewrites_only_the_gold_rows_it_touches(spark, tmp_path):
    snapshot, root, day = full_load(spark, (1, 8, 9)), str(tmp_path / "gold"), dt.date(2025, 1, 1)
    moved = [list(change_row(10, "U", "2024-01-05 00:00:00", 9, name="BIA")), list(change_row(11, "D", "2024-01-06 00:00:00", 8))]
    moved[0][8] = "Chile"  # from one group to another
    log = spark.createDataFrame([*all_rows(), *map(tuple, moved)], S.CDC_SCHEMA)
    for until in (dt.date(2024, 1, 4), dt.date(2024, 1, 5), None, None):
        gold_upkeep.gold_incremental_job(snapshot, log, root, day, until)
    batches = read_batches(spark, f"{root}/gold_clientes", gold_upkeep.CUSTOMER_SCHEMA).collect()
    runs = sorted({r["lote"] for r in batches})
    assert [sorted(r[S.KEY] for r in batches if r["lote"] == run) for run in runs] == [[1, 8, 9], [1, 2, 3], [9], [8]]
    assert stored_gold(spark, root) == rebuilt_gold(snapshot, log, day)
    counts = {(r["dia"].day, r[S.COUNTRY]): r["num_clientes"] for r in gold_upkeep.metrics_history(spark, root).collect()}
    assert counts == {(1, "Brasil"): 4, (2, "Brasil"): 3, (3, "Brasil"): 4, (5, "Brasil"): 3, (5, "Chile"): 1, (6, "Brasil"): 2}


def test_gold_by_day_is_the_same_for_any_runs_and_after_an_interruption(spark, tmp_path, monkeypatch):
    snapshot, day = full_load(spark, (1, 2)), dt.date(2025, 1, 1)
    log = spark.createDataFrame(all_rows(), S.CDC_SCHEMA)
    at_once, by_day = str(tmp_path / "a"), str(tmp_path / "b")
    gold_upkeep.gold_incremental_job(snapshot, log, at_once, day)
    gold_upkeep.gold_incremental_job(snapshot, log, by_day, day, dt.date(2024, 1, 1))

    def fail(*_):
        raise RuntimeError("made up for the test: lost between the two Gold tables")

    with monkeypatch.context() as broken:
        broken.setattr(gold_upkeep, "group_history", fail)
        with pytest.raises(RuntimeError):
            gold_upkeep.gold_incremental_job(snapshot, log, by_day, day, dt.date(2024, 1, 2))
    gold_upkeep.gold_incremental_job(snapshot, log, by_day, day)
    assert stored_gold(spark, by_day) == stored_gold(spark, at_once) == rebuilt_gold(snapshot, log, day)
    assert sorted_rows(gold_upkeep.metrics_history(spark, by_day)) == sorted_rows(gold_upkeep.metrics_history(spark, at_once))


def test_dedupe_passes_the_first_landed_copy_once(spark, tmp_path):
    landing = str(tmp_path / "land")
    for i in range(len(WAVES)):
        land(spark, landing, i)
        stream.run_dedupe(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"), files_per_batch=1)
    out = stream.read_dedupe_output(spark, str(tmp_path / "out")).collect()
    assert sorted(r[S.CHANGE_SEQ] for r in out) == [1, 2, 3, 4, 5, 6]
    assert [r[S.LANDING_FILE] for r in out if r[S.CHANGE_SEQ] == 3] == ["a"]


def test_hourly_counts_include_late_events_once(spark, tmp_path):
    landing = str(tmp_path / "land")
    for i in range(len(WAVES)):
        land(spark, landing, i)
        stream.run_hourly_counts(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"), files_per_batch=1)
    got = {(r["window_start"], r[S.SOURCE_TABLE]): (r["num_eventos"], r["num_delecoes"]) for r in stream.hourly_table(spark, str(tmp_path / "out")).collect()}
    assert got[(dt.datetime(2024, 1, 1, 2), "clientes_pf")] == (1, 0)
    assert got[(dt.datetime(2024, 1, 1, 3), "clientes_pf")] == (1, 0)
    assert got[(dt.datetime(2024, 1, 2, 0), "clientes_pf")] == (1, 1)
    assert sum(v[0] for v in got.values()) == 6


def test_file_quality_counts_each_file_once(spark, tmp_path):
    landing = str(tmp_path / "land")
    for i in range(len(WAVES)):
        land(spark, landing, i)
        stream.run_file_quality(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"), files_per_batch=1)
        stream.run_file_quality(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"), files_per_batch=1)
    got = {r[S.LANDING_FILE]: (r["num_linhas"], r["num_eventos"], r["num_delecoes"]) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {"a": (3, 3, 0), "b": (2, 2, 1), "c": (2, 2, 0)}


def test_csv_ingest_is_exactly_once_across_restarts(spark, tmp_path):
    landing, bronze, ck = tmp_path / "land", str(tmp_path / "bronze"), str(tmp_path / "ck")
    landing.mkdir()
    header = ",".join(S.CUSTOMER_COLUMNS)
    for i in range(3):
        (landing / f"export_{i}.csv").write_text(f"{header}\n{i},ana,Brasil,SP,Rua,1,x,2000-01-01,2024-01-01,PF,1.0\n")
        csv_ingest.run_csv_bronze_ingest(spark, str(landing), bronze, ck, dt.date(2025, 1, 1), files_per_batch=1)
        csv_ingest.run_csv_bronze_ingest(spark, str(landing), bronze, ck, dt.date(2025, 1, 1), files_per_batch=1)
    rows = spark.read.schema(S.CURATED_SCHEMA).parquet(bronze).collect()
    assert sorted(r[S.KEY] for r in rows) == [0, 1, 2]
    assert {r[S.NAME] for r in rows} == {"ANA"} and {r[S.RUN_DATE] for r in rows} == {"20250101"}


def results_when_recorded(spark, monkeypatch, *folders):
    """For each entry in the event ledger: how many batches each of ``folders`` held by then."""
    from lakecurate.streaming.ledger import EventLedger

    seen, record = [], EventLedger.record

    def noted(ledger, events, batch_id):
        seen.append([len(complete_batches(spark, str(f))) for f in folders])
        record(ledger, events, batch_id)

    monkeypatch.setattr(EventLedger, "record", noted)
    return seen


def test_hourly_counts_use_the_kept_events_before_the_ledger_changes(spark, tmp_path, monkeypatch):
    seen = results_when_recorded(spark, monkeypatch, tmp_path / "out")
    for i in range(2):
        land(spark, str(tmp_path / "land"), i)
        stream.run_hourly_counts(spark, str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert seen == [[1], [2]]


def test_silver_and_gold_use_the_kept_events_before_the_ledger_changes(spark, tmp_path, monkeypatch):
    root = tmp_path / "lake"
    seen = results_when_recorded(spark, monkeypatch, root / "silver" / "state", root / "gold" / "gold_clientes_metricas")
    land(spark, str(tmp_path / "land"), 0)
    incremental.incremental_silver_job(
        spark, str(tmp_path / "land"), f"{root}/silver", str(tmp_path / "ck"), full_load(spark, (1, 9)), f"{root}/gold", dt.date(2025, 1, 1)
    )
    assert seen == [[2, 2]]  # the full load and the batch


def test_gold_by_day_stores_new_events_once(spark, tmp_path, monkeypatch):
    names, stored = [], gold_upkeep.stored
    monkeypatch.setattr(gold_upkeep, "stored", lambda df, name: names.append(name) or stored(df, name))
    log = spark.createDataFrame(all_rows(), S.CDC_SCHEMA)
    gold_upkeep.gold_incremental_job(full_load(spark, (1, 2)), log, str(tmp_path / "gold"), dt.date(2025, 1, 1))
    assert names == ["gold_steps", "new_events", "gold_steps"]


def test_ledger_keeps_one_file_for_each_range_of_a_batch(spark, tmp_path):
    from lakecurate.streaming.ledger import EventLedger

    ledger = EventLedger(spark, str(tmp_path / "ledger"), range_width=10)
    ledger.record(spark.range(0, 30, numPartitions=6).withColumnRenamed("id", S.CHANGE_SEQ), 0)
    assert [len(list((tmp_path / "ledger" / f"faixa={r}" / "lote=0").glob("*.parquet"))) for r in range(3)] == [1, 1, 1]


def test_dedupe_deals_out_whole_rows_once(spark, tmp_path, capsys):
    from lakecurate.streaming.ledger import EventLedger

    ledger, log = EventLedger(spark, str(tmp_path / "ledger")), spark.createDataFrame(all_rows(), S.CDC_SCHEMA)
    ledger.record(log.limit(2), 0)
    with_image = stream.first_copies(log)
    ledger.unseen(with_image.hint("merge"), 1, landed=log).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2  # the rows and the ledger's numbers


def test_ledger_returns_unseen_events_and_prunes_ranges(spark, tmp_path):
    from lakecurate.streaming.ledger import EventLedger

    ledger = EventLedger(spark, str(tmp_path / "ledger"), range_width=10)
    first = spark.range(0, 25).withColumnRenamed("id", S.CHANGE_SEQ)
    ledger.record(first, 0)
    second = spark.range(20, 32).withColumnRenamed("id", S.CHANGE_SEQ)
    unseen = ledger.unseen(second, 1)
    assert sorted(r[0] for r in unseen.collect()) == list(range(25, 32))
    # a replay of batch 0 sees nothing as already recorded by an earlier batch
    assert ledger.unseen(first, 0).count() == 25
    opened = unseen.inputFiles()
    assert opened and all("/faixa=2/" in file for file in opened)


def test_only_batches_written_to_their_end_count(spark, tmp_path):
    path, schema = str(tmp_path / "t"), spark.range(1).schema
    assert read_batches(spark, path, schema).count() == 0
    for batch in (10, 2):
        write_batch(spark.range(batch), path, batch)
    write_batch(spark.range(3), path, 2)  # the same batch again
    (tmp_path / "t" / "lote=11").mkdir()
    assert complete_batches(spark, path) == [2, 10]
    assert read_batches(spark, path, schema, before=10).count() == 3
