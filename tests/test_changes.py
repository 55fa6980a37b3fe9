"""Change-log merge laws and audits."""

import datetime as dt
import itertools
import random

from lakecurate import schema as S
from lakecurate.operators import cdc
from pyspark.sql import functions as F

from made_up_rows import change_row


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_delete_then_older_update_in_a_later_batch_stays_deleted(change_log):
    log = [
        change_row(1, "I", "2024-01-01 00:00:00", 7),
        change_row(3, "D", "2024-01-03 00:00:00", 7),
        # older update landing last, in another file
        change_row(2, "U", "2024-01-02 00:00:00", 7, ingest="2024-02-01 00:00:00", file="late"),
    ]
    assert cdc.live_state(change_log(log)).count() == 0
    consolidated = cdc.consolidate(change_log(log)).first()
    assert consolidated[S.OP] == "D" and consolidated[S.CHANGE_SEQ] == 3


def test_reinsert_after_delete_is_live_and_resurrected(change_log):
    log = [
        change_row(1, "I", "2024-01-01 00:00:00", 7),
        change_row(2, "D", "2024-01-02 00:00:00", 7),
        change_row(3, "I", "2024-01-03 00:00:00", 7, name="NOVA"),
    ]
    live = cdc.live_state(change_log(log)).collect()
    assert [r[S.NAME] for r in live] == ["NOVA"]
    res = cdc.resurrected_keys(change_log(log)).collect()
    assert [(r[S.KEY], r["num_delecoes"], r["last_op"]) for r in res] == [(7, 1, "I")]


def test_merge_is_the_same_for_any_split_order_and_replay(spark, change_log):
    rng = random.Random(3)
    log = []
    for seq in range(1, 120):
        key = rng.randint(1, 12)
        op = rng.choice(["I", "U", "U", "D"])
        commit = f"2024-01-{rng.randint(1, 9):02d} 0{rng.randint(0, 9)}:00:00"
        log.append(change_row(seq, op, commit, key, name=f"N{seq}"))
    expected = rows_of(cdc.live_state(change_log(log)))
    parts = [log[i::3] for i in range(3)]
    for order in itertools.permutations(range(3)):
        state = None
        for i in order:
            batch = cdc.log_events(change_log(parts[i]))
            state = batch if state is None else cdc.apply_changes(state, batch)
        # replay the first part again
        state = cdc.apply_changes(state, cdc.log_events(change_log(parts[order[0]])))
        assert rows_of(cdc.live_rows(state)) == expected


def test_snapshot_keys_without_events_keep_their_row(spark, change_log):
    snap = spark.createDataFrame(
        [(5, "clientes_pf", "SNAP", None, None, None, None, None, None, None, "PF", None, dt.datetime(2024, 1, 1, 3))],
        "cod_cliente bigint, source_table string, nm_cliente string, nm_pais_cliente string, "
        "nm_cidade_cliente string, nm_rua_cliente string, num_casa_cliente int, telefone_cliente string, "
        "dt_nascimento_cliente date, dt_atualizacao date, tp_pessoa string, vl_renda double, snapshot_ts timestamp",
    )
    log = change_log([change_row(1, "U", "2024-02-01 00:00:00", 6)])
    merged = {r[S.KEY]: r for r in cdc.merge(snap, log).collect()}
    assert merged[5][S.NAME] == "SNAP" and merged[5]["last_commit_ts"] == dt.datetime(2024, 1, 1, 3)
    assert 6 in merged
    past = cdc.merge(snap, log, at=dt.datetime(2024, 1, 15)).collect()
    assert [r[S.KEY] for r in past] == [5]


def test_dedupe_counts_deliveries_and_first_landing(change_log):
    log = [
        change_row(1, "U", "2024-01-01 00:00:00", 7, ingest="2024-01-01 00:00:09", file="a"),
        change_row(1, "U", "2024-01-01 00:00:00", 7, ingest="2024-01-03 00:00:00", file="b"),
        change_row(1, "U", "2024-01-01 00:00:00", 7, ingest="2024-01-01 00:00:09", file="a"),
    ]
    row = cdc.replay_free(change_log(log)).first()
    assert row["num_entregas"] == 3 and row["first_ingest_ts"] == dt.datetime(2024, 1, 1, 0, 0, 9)


def test_late_arrivals_match_brute_force(change_log):
    rng = random.Random(11)
    log = []
    for seq in range(1, 200):
        commit = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 100))
        ingest = commit + dt.timedelta(minutes=rng.choice([1, 2, 3, 600, 3000]))
        log.append(change_row(seq, "U", commit.isoformat(" "), rng.randint(1, 6), ingest=ingest.isoformat(" ")))
    got = {r[S.CHANGE_SEQ] for r in cdc.late_arrivals(change_log(log)).collect()}
    expected = set()
    for e in log:
        for f in log:
            if e[6] == f[6] and (f[2], f[0]) > (e[2], e[0]) and f[3] < e[3]:
                expected.add(e[0])
    assert got == expected


def test_late_arrivals_never_reread_the_rest_of_a_key_for_each_event(change_log, capsys):
    # A frame that ends at the last row is added up anew for every row of it.
    cdc.late_arrivals(change_log([change_row(1, "U", "2024-01-01 00:00:00", 7)])).explain()
    plan = capsys.readouterr().out.lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_prior_states_match_brute_force(change_log):
    rng = random.Random(19)
    log = []
    for seq in range(1, 160):
        commit = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 120))
        log.append(change_row(seq, rng.choice(["I", "U", "U", "D"]), commit.isoformat(" "), rng.randint(1, 4)))
    got = {r[S.CHANGE_SEQ]: r["estado_anterior"] for r in cdc.prior_states(None, change_log(log)).collect()}
    expected = {}
    for e in log:
        earlier = [f for f in log if f[6] == e[6] and (f[2], f[0]) < (e[2], e[0])]
        if not earlier:
            expected[e[0]] = "ausente"
        else:
            expected[e[0]] = "removido" if max(earlier, key=lambda f: (f[2], f[0]))[1] == "D" else "vivo"
    assert got == expected


def test_merge_accepts_the_landed_full_load(spark, change_log, tmp_path):
    from lakecurate.plans import jobs

    snap = spark.createDataFrame(
        [(5, "clientes_pf", "SNAP", None, None, None, None, None, None, None, "PF", None, dt.datetime(2024, 1, 1, 3))],
        "cod_cliente bigint, source_table string, nm_cliente string, nm_pais_cliente string, "
        "nm_cidade_cliente string, nm_rua_cliente string, num_casa_cliente int, telefone_cliente string, "
        "dt_nascimento_cliente date, dt_atualizacao date, tp_pessoa string, vl_renda double, snapshot_ts timestamp",
    )
    path = str(tmp_path / "bronze_snapshot")
    earlier = snap.withColumn("snapshot_ts", F.lit(dt.datetime(2023, 12, 30, 3)))
    for load in (earlier, snap):
        jobs.snapshot_load_job(load, path)
    landed = spark.read.parquet(path)
    assert landed.count() == 1
    log = change_log([change_row(1, "U", "2024-02-01 00:00:00", 5, name="NOVO")])
    assert rows_of(cdc.merge(landed, log).select(S.NAME)) == rows_of(cdc.merge(snap, log).select(S.NAME)) == [("NOVO",)]


def test_landing_gives_the_same_rows_however_files_are_grouped(spark, change_log, tmp_path):
    from lakecurate.plans import jobs

    log = [
        change_row(1, "I", "2024-01-01 00:00:00", 1, file="a"),
        change_row(1, "I", "2024-01-01 00:00:00", 1, file="a"),
        change_row(2, "U", "2024-01-02 00:00:00", 1, ingest="2024-01-03 00:00:00", file="b"),
        change_row(2, "U", "2024-01-02 00:00:00", 1, ingest="2024-01-05 00:00:00", file="c"),
        change_row(3, "D", "2024-01-04 00:00:00", 2, file="c", table="clientes_pj"),
    ]
    at_once, in_runs = str(tmp_path / "once"), str(tmp_path / "runs")
    jobs.land_changes(change_log(log), at_once)
    for name in ["a", "b", "c"]:
        jobs.land_changes(change_log([r for r in log if r[4] == name]), in_runs)
    read = lambda p: rows_of(spark.read.schema(jobs.LANDED_SCHEMA).parquet(p))
    assert read(at_once) == read(in_runs)
    assert len(read(in_runs)) == len(log)
    partitions = {(r["dt_particao"], r["source_table"]) for r in spark.read.schema(jobs.LANDED_SCHEMA).parquet(in_runs).collect()}
    assert ("20240103", "clientes_pf") in partitions and ("20240104", "clientes_pj") in partitions
