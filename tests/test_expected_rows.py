"""Reports over the history, Silver, the change log and Gold: made-up rows with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from lakecurate import schema as S
from lakecurate.operators import cdc, gold, history, profile, quality
from lakecurate.plans import layers
from made_up_rows import change_row, customer_row

AS_OF = dt.date(2025, 1, 1)
PHONE = "(11)91234-5678"


def day(month, number, year=2024):
    return dt.date(year, month, number)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def expected(*values):
    return sorted(values, key=repr)


# History


def test_customers_per_number_of_versions(customers):
    df = customers([customer_row(k) for k in (1, 1, 2, 3, 3)])
    assert rows(history.version_count_distribution(df)) == [(1, 1), (2, 2)]


def test_activity_per_month(customers):
    dated = [(1, day(1, 5)), (1, day(1, 31)), (2, day(2, 1)), (3, None)]
    df = customers([customer_row(k, updated=d) for k, d in dated])
    assert rows(history.monthly_update_activity(df)) == expected(("2024-01", 2, 1), ("2024-02", 1, 1), (None, 1, 1))


def test_state_at_a_date_includes_that_date_only_up_to_it(customers):
    dated = [(1, day(12, 31, 2019), 1.0), (1, day(1, 1, 2020), 2.0), (1, day(1, 2, 2020), 3.0), (2, None, 4.0), (3, day(1, 1, 2021), 5.0)]
    df = customers([customer_row(k, updated=d, income=i) for k, d, i in dated])
    assert rows(history.state_as_of(df, day(1, 1, 2020)).select(S.KEY, S.INCOME)) == [(1, 2.0)]


def test_distinct_values_ignore_spelling_of_names_and_missing_streets(customers):
    df = customers(
        [
            customer_row(1, name="Ana  B", street="Rua A", number=10, phone="1", income=1.0),
            customer_row(1, name=" ana b ", street="Rua A", number=None, phone=None, income=1.0),
            customer_row(1, name="ANA C", street=None, number=10, phone="2", income=None),
        ]
    )
    assert rows(history.distinct_values_per_customer(df)) == [(1, 3, 2, 2, 1, 2)]


def test_exact_repeats_compare_nulls_as_equal(customers):
    df = customers([customer_row(1, born=None), customer_row(1, born=None), customer_row(1), customer_row(2)])
    found = history.exact_duplicate_versions(df).collect()
    assert [(r[S.KEY], r[S.BIRTH], r["ocorrencias"]) for r in found] == [(1, None, 2)]


def test_country_spellings_share_a_key(customers):
    df = customers([customer_row(k, country=c) for k, c in [(1, " Brasil"), (1, "Brasil"), (1, "Brasil"), (2, "brasil"), (3, None)]])
    assert rows(history.country_name_variants(df)) == expected(
        (" Brasil", "BRASIL", 1, 1), ("Brasil", "BRASIL", 2, 1), ("brasil", "BRASIL", 1, 1), (None, None, 1, 1)
    )


def test_income_per_person_type_as_written(customers):
    df = customers([customer_row(k, person_type=t, income=i) for k, t, i in [(1, "PF", 1.0), (2, "PF", None), (3, "PF", 3.0), (4, "pf", None)]])
    assert rows(history.income_by_person_type(df)) == expected(("PF", 3, 1, 1.0, 3.0, 2.0), ("pf", 1, 1, None, None, None))


# Silver runs


@pytest.fixture
def silver(spark):
    def make(*runs):
        return spark.createDataFrame([customer_row(**values) + (run,) for run, values in runs], S.CURATED_SCHEMA)

    return make


def test_a_rerun_is_found_and_the_newest_run_settles_equal_dates(spark, silver, tmp_path):
    again = ("20241202", dict(key=1, income=2.0))
    silver(("20241201", dict(key=1, income=1.0)), again, again, ("20241201", dict(key=2))).write.parquet(str(tmp_path / "cliente_silver.parquet"))
    latest = layers.silver_cross_run_latest(spark, str(tmp_path)).select(S.KEY, S.INCOME, S.RUN_DATE)
    assert rows(latest) == [(1, 2.0, "20241202"), (2, 1000.0, "20241201")]
    assert rows(layers.silver_rerun_duplicates(spark, str(tmp_path))) == [("20241202", 1, 2, 1)]


def test_quality_per_run_equals_the_quality_of_each_run_alone(silver):
    runs = [("20241201", dict(key=1)), ("20241201", dict(key=2, name=None, born=None)), ("20241202", dict(key=3, person_type="XX", phone=None))]
    rules = quality.customer_rules(AS_OF)
    report = quality.quality_report(silver(*runs), rules)
    measures = lambda row: {k: v for k, v in row.asDict().items() if k not in (S.RUN_DATE, "dt_referencia")}
    summaries = {r[S.RUN_DATE]: measures(r) for r in quality.quality_summary_by(report, [S.RUN_DATE]).collect()}
    failures = quality.rule_failures(report, rules, by=[S.RUN_DATE])
    assert set(summaries) == {"20241201", "20241202"}
    for run, summary in summaries.items():
        alone = quality.quality_report(silver(*[r for r in runs if r[0] == run]), rules)
        whole = measures(quality.quality_summary(alone).first())
        assert summary == {k: whole[k] for k in summary}
        assert rows(failures.where(failures[S.RUN_DATE] == run).drop(S.RUN_DATE)) == rows(quality.rule_failures(alone, rules))


def test_column_profile(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", -0.0), (" ", None), (None, 1.0)], "t string, x double")
    assert rows(profile.column_profile(df)) == [("t", 4, 1, 1, 2, 2), ("x", 4, 1, None, 2, 2)]


# Change log


@pytest.fixture
def full_load(spark):
    def make(*loaded):
        at = dt.datetime(2024, 1, 1, 3)
        data = [row + ("clientes_pf", at) for row in loaded]
        added = [T.StructField(S.SOURCE_TABLE, T.StringType()), T.StructField(S.SNAPSHOT_TS, T.TimestampType())]
        return spark.createDataFrame(data, T.StructType(S.CUSTOMER_SCHEMA.fields + added))

    return make


@pytest.fixture
def log(change_log):
    return change_log(
        [
            change_row(1, "I", "2024-01-01T23:59:00", 7),
            change_row(1, "I", "2024-01-01T23:59:00", 7, ingest="2024-01-03T00:00:00", file="f1"),
            change_row(2, "U", "2024-01-02T00:00:00", 7, ingest="2024-01-02T02:00:00"),
            change_row(3, "D", "2024-01-02T05:00:00", 7),
            change_row(4, "I", "2024-01-02T06:00:00", 8, table="clientes_pj"),
        ]
    )


def test_change_counts_take_a_redelivered_event_once(log):
    assert rows(cdc.daily_stats(log)) == expected(
        (day(1, 1), "clientes_pf", "I", 1, 1, 2),
        (day(1, 2), "clientes_pf", "U", 1, 1, 1),
        (day(1, 2), "clientes_pf", "D", 1, 1, 1),
        (day(1, 2), "clientes_pj", "I", 1, 1, 1),
    )
    assert rows(cdc.deleted_keys(log)) == [("clientes_pf", 7, dt.datetime(2024, 1, 2, 5), 3)]
    assert rows(cdc.most_changed(log, 1)) == [(1, "clientes_pf", 7, 3)]
    slow, quick = rows(cdc.lag_stats(log))
    assert slow == ("clientes_pf", 3, pytest.approx(7210 / 3), 7200.0, 1, 1) and quick == ("clientes_pj", 1, 5.0, 5.0, 0, 0)


def test_audit_trail_names_what_changed(full_load, change_log):
    loaded = full_load(customer_row(7, country="Brasil", updated=day(2, 1), income=50.0))
    at = dt.datetime(2024, 2, 1, 8)
    found = cdc.audit_trail(loaded, change_log([change_row(2, "U", at.isoformat(), 7, phone="new")] * 2))
    event = (2, "U", at, "clientes_pf", 7)
    assert rows(found) == expected(event + (S.PHONE_RAW, PHONE, "new", None, None), event + (S.INCOME, None, None, 50.0, 100.0))


def test_customer_base_moves_month_by_month(full_load, change_log):
    events = [change_row(1, "I", "2024-01-10T00:00:00", 8), change_row(2, "D", "2024-03-05T00:00:00", 7)]
    found = cdc.monthly_movement(full_load(customer_row(7)), change_log(events))
    assert rows(found) == expected(
        ("clientes_pf", day(1, 1), 1, 1, 0, 2), ("clientes_pf", day(2, 1), 2, 0, 0, 2), ("clientes_pf", day(3, 1), 2, 0, 1, 1)
    )


def test_silver_is_reconciled_with_the_source(silver, full_load, change_log):
    stored = silver(*[("20241201", dict(key=k, updated=day(1, 1))) for k in (1, 2, 3)])
    loaded = full_load(customer_row(1), customer_row(2, updated=day(2, 1)), customer_row(3), customer_row(4))
    found = cdc.reconcile(stored, loaded, change_log([change_row(1, "D", "2024-05-01T00:00:00", 3)]))
    assert rows(found) == [(2, "atrasado", day(1, 1), day(2, 1)), (3, "sobra", day(1, 1), None), (4, "ausente", None, day(1, 1))]


# Gold


def test_gold_view_holds_live_customers_with_age_and_score(full_load, change_log):
    events = [change_row(1, "U", "2024-02-01T00:00:00", 7, name="Ana", phone="123")] * 2 + [change_row(2, "D", "2024-02-02T00:00:00", 8)]
    found = gold.gold_customer_view(full_load(customer_row(7), customer_row(8)), change_log(events), AS_OF)
    # Without a usable phone, only the contact rule fails.
    assert rows(found) == [("clientes_pf", 7, "ANA", "Brasil", "SP", None, dt.date(1990, 1, 1), "PF", 100.0, 2, 35, 7)]


def test_gold_metrics_and_their_subtotals(spark):
    schema = f"{S.COUNTRY} string, {S.PERSON_TYPE} string, {S.AGE} bigint, {S.INCOME} double, {quality.SCORE} int"
    view = spark.createDataFrame([("A", "PF", 30, 100.0, 8), ("A", "PF", 40, None, 7), ("A", "PJ", None, 10.0, None)], schema)
    groups = [("A", "PF", 2, 35.0, 100.0, 0.5), ("A", "PJ", 1, None, 10.0, 0.0)]
    assert rows(gold.gold_metrics(view)) == groups
    everyone = (3, 35.0, 55.0, pytest.approx(1 / 3))
    rolled = {r[:3]: r[3:] for r in map(tuple, gold.gold_metrics_rollup(view).collect())}
    assert rolled == {("pais_tipo",) + g[:2]: g[2:] for g in groups} | {("pais", "A", None): everyone, ("total", None, None): everyone}


def test_age_bands_round_down(spark):
    ages = spark.createDataFrame([(-1,), (0,), (9,), (10,), (None,)], f"{S.AGE} bigint")
    assert rows(gold.age_band_distribution(ages)) == expected((-10, 1), (0, 2), (10, 1), (None, 1))
