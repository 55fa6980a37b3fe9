"""Physical plans have the shape the operators are designed for."""

from lakecurate.plans import changes, gold, layers, registry


def plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_row_limits_each_key_before_the_shuffle(spark, data_root):
    text = plan_text(registry.latest_per_customer(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_top_n_avoids_a_full_sort(spark, data_root):
    df = registry.top_n_most_updated(spark, f"{data_root}/sf0.001")
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString()


def test_birth_filter_and_columns_reach_the_scan(spark, data_root):
    df = registry.average_current_age(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().sparkPlan().toString()
    read = text.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert {field.split(":")[0] for field in read.split(",")} == {"cod_cliente", "dt_atualizacao", "dt_nascimento_cliente"}


def test_filter_is_pushed_to_parquet(spark, data_root):
    text = registry.filter_birth_present(spark, f"{data_root}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(dt_nascimento_cliente)]" in text


def test_quality_summary_is_one_scan_and_no_python(spark, data_root):
    df = layers.dq_summary_by_run(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("FileScan") == 1
    for slow in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert slow not in text


def test_change_log_queries_run_without_python(spark, data_root):
    for df in (
        changes.cdc_merge(spark, f"{data_root}/sf0.001"),
        changes.cdc_late_arrivals(spark, f"{data_root}/sf0.001"),
        gold.gold_customer_view(spark, f"{data_root}/sf0.001"),
    ):
        text = df._jdf.queryExecution().sparkPlan().toString()
        assert "EvalPython" not in text and "InPandas" not in text


def test_late_arrivals_read_and_shuffle_the_log_once(spark, data_root):
    df = changes.cdc_late_arrivals(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_quality_job_reads_only_the_selected_runs(spark, data_root, tmp_path):
    import datetime as dt

    from lakecurate.plans import jobs

    path = str(tmp_path / "silver")
    spark.read.parquet(f"{data_root}/sf0.001/cliente_silver.parquet").write.partitionBy("anomesdia").parquet(path)
    run = spark.read.parquet(f"{data_root}/sf0.001/cliente_silver.parquet").select("anomesdia").first()[0]
    summary = jobs.quality_job(spark, path, dt.date(2025, 1, 1), run_dates=[run])
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "anomesdia" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    expected = spark.read.parquet(f"{data_root}/sf0.001/cliente_silver.parquet").where(f"anomesdia = '{run}'").count()
    assert summary.first()["total_registros"] == expected
