"""The command-line entry points run jobs end to end."""

import datetime as dt

from pyspark.sql import functions as F

from lakecurate import cli
from lakecurate import schema as S
from lakecurate.sources.parquet import append_partitioned, read_partitioned
from made_up_rows import change_row, customer_row


def test_query_command_writes_the_query_result(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    cli.main(["query", "top_n_most_updated", "--tables", f"{data_root}/sf0.001", "--out", out])
    rows = spark.read.parquet(out).orderBy("posicao").collect()
    assert [r["posicao"] for r in rows] == [1, 2, 3, 4, 5]


def test_etl_command_appends_bronze_and_silver(spark, tmp_path):
    # a made-up export with two versions of one customer
    exports = tmp_path / "exports"
    exports.mkdir()
    header = ",".join(S.CUSTOMER_COLUMNS)
    (exports / "a.csv").write_text(
        f"{header}\n1,ana,Brasil,SP,Rua,1,(11)91234-5678,2000-01-01,2024-01-01,PF,1.0\n"
        "1,ana,Brasil,SP,Rua,1,123,2000-01-01,2024-02-01,PF,1.0\n"
    )
    bronze, silver = str(tmp_path / "bronze"), str(tmp_path / "silver")
    cli.main(["etl", "--csv", str(exports), "--bronze", bronze, "--silver", silver, "--as-of", "2025-01-01"])
    assert read_partitioned(spark, bronze).count() == 2
    rows = read_partitioned(spark, silver).collect()
    assert len(rows) == 1 and rows[0][S.PHONE] is None and rows[0][S.UPDATED] == dt.date(2024, 2, 1)
    assert rows[0][S.RUN_DATE] == "20250101"


def test_gold_refresh_and_role_view_commands(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    gold = str(tmp_path / "gold")
    cli.main(
        ["gold-refresh", "--snapshot", f"{tables}/cliente_snapshot.parquet",
         "--changes", f"{tables}/cliente_cdc.parquet", "--gold", gold, "--as-of", "2025-01-01"]
    )
    view = spark.read.parquet(f"{gold}/gold_clientes")
    metrics = spark.read.parquet(f"{gold}/gold_clientes_metricas")
    assert view.count() > 0 and metrics.count() > 0
    cli.main(
        ["role-views", "--table", f"gold_clientes={gold}/gold_clientes",
         "--policy-columns", f"{tables}/perfil_colunas.parquet",
         "--policy-rows", f"{tables}/perfil_paises.parquet"]
    )
    south = spark.table("operacoes_sul_gold_clientes")
    assert "dt_atualizacao" not in south.columns
    assert {r[0] for r in south.select("nm_pais_cliente").distinct().collect()} <= {"Brasil", "Uruguai", "Argentina", "Paraguai"}


def test_deletes_reach_silver_and_then_gold(spark, customers, change_log, tmp_path):
    day = dt.date(2024, 1, 1)
    paths = {name: str(tmp_path / name) for name in ("snapshot", "changes", "silver", "log", "gold")}
    loaded = customers([customer_row(1), customer_row(2), customer_row(3)])
    loaded.withColumns({"source_table": F.lit("clientes_pf"), "snapshot_ts": F.lit(dt.datetime(2024, 1, 1))}).write.parquet(paths["snapshot"])
    # Customer 2 is deleted; customer 3 is deleted and inserted again.
    events = [change_row(5, "D", "2024-02-01", 2), change_row(6, "D", "2024-02-01", 3), change_row(7, "I", "2024-02-02", 3)]
    change_log(events).write.parquet(paths["changes"])
    stored = loaded.withColumnRenamed(S.PHONE_RAW, S.PHONE)
    runs = {"20241101": [1, 2, 3], "20241102": [2], "20241103": [1, 3]}  # the second run loses all its rows
    for run, keys in runs.items():
        append_partitioned(stored.where(F.col(S.KEY).isin(keys)).withColumn(S.RUN_DATE, F.lit(run)), paths["silver"])
    untouched = sorted((tmp_path / "silver" / "anomesdia=20241103").iterdir())
    for _ in range(2):
        cli.main(["remove-deleted", *(x for n in ("snapshot", "changes", "silver", "log") for x in (f"--{n}", paths[n]))])
    left = sorted((r[S.RUN_DATE], r[S.KEY]) for r in read_partitioned(spark, paths["silver"]).collect())
    assert left == [("20241101", 1), ("20241101", 3), ("20241103", 1), ("20241103", 3)]
    assert sorted((tmp_path / "silver" / "anomesdia=20241103").iterdir()) == untouched
    assert sorted(tuple(r) for r in spark.read.parquet(paths["log"]).select(S.RUN_DATE, S.KEY, "num_linhas").collect()) == [
        ("20241101", 2, 1),
        ("20241102", 2, 1),
    ]
    cli.main(["gold-from-silver", "--silver", paths["silver"], "--gold", paths["gold"], "--as-of", f"{day}"])
    gold = {r[S.KEY]: r["num_atualizacoes"] for r in spark.read.parquet(f"{paths['gold']}/gold_clientes").collect()}
    assert gold == {1: 1, 3: 1}
