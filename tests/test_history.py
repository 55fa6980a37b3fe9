"""Version-history operators: current row, counts, ages, intervals, audits."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lakecurate import schema as S
from lakecurate.functions.columns import age_in_years
from lakecurate.operators import history
from made_up_rows import customer_row

AS_OF = dt.date(2025, 1, 1)


def test_age_is_not_calendar_age(spark):
    row = spark.range(1).select(age_in_years(F.lit(dt.date(2001, 3, 1)), dt.date(2019, 3, 1)).alias("a")).first()
    assert row["a"] == 17


def test_future_birth_gives_negative_age(spark):
    row = spark.range(1).select(age_in_years(F.lit(dt.date(2030, 6, 15)), AS_OF).alias("a")).first()
    assert row["a"] < 0


def test_latest_keeps_keys_with_only_null_dates_and_null_keys(customers):
    df = customers(
        [
            customer_row(1, updated=None, income=1.0),
            customer_row(1, updated=None, income=2.0),
            customer_row(None, updated=dt.date(2020, 1, 1)),
            customer_row(None, updated=dt.date(2021, 1, 1)),
            customer_row(2, updated=None),
            customer_row(2, updated=dt.date(2019, 1, 1), income=7.0),
        ]
    )
    rows = {r[S.KEY]: r for r in history.latest_per_key(df).collect()}
    assert set(rows) == {1, 2, None}
    assert rows[None][S.UPDATED] == dt.date(2021, 1, 1)
    assert rows[2][S.INCOME] == 7.0


def test_future_version_wins(customers):
    df = customers([customer_row(1, updated=dt.date(2030, 1, 1), income=5.0), customer_row(1, updated=dt.date(2024, 1, 1))])
    assert history.latest_per_key(df).first()[S.INCOME] == 5.0


def test_latest_ignores_input_order_and_is_idempotent(spark, customers):
    rng = random.Random(7)
    rows = [
        customer_row(rng.randint(1, 20), income=float(rng.randint(1, 5)), updated=rng.choice([None, dt.date(2024, 1, rng.randint(1, 3))]))
        for _ in range(200)
    ]
    once = sorted(map(tuple, history.latest_per_key(customers(rows)).collect()), key=repr)
    rng.shuffle(rows)
    shuffled = customers(rows).repartition(5)
    again = sorted(map(tuple, history.latest_per_key(shuffled).collect()), key=repr)
    twice = sorted(map(tuple, history.latest_per_key(history.latest_per_key(shuffled)).collect()), key=repr)
    assert once == again == twice


def test_current_age_skips_customers_whose_newest_row_lacks_birth(customers):
    df = customers(
        [
            customer_row(1, born=None, updated=dt.date(2024, 1, 1)),
            customer_row(1, born=dt.date(1990, 1, 1), updated=dt.date(2023, 1, 1)),
            customer_row(2, born=dt.date(2000, 1, 1)),
        ]
    )
    row = history.average_current_age(df, AS_OF).first()
    assert row["idade_media"] == 25.0


def test_current_age_of_nobody_is_null(customers):
    assert history.average_current_age(customers([customer_row(1, born=None)]), AS_OF).first()["idade_media"] is None


def test_top_n_breaks_ties_on_the_lower_key(customers):
    rows = [customer_row(k) for k in [5, 5, 3, 3, 9, 9, 9, 1]]
    top = history.top_n_most_updated(customers(rows), 2).collect()
    assert [(r["posicao"], r[S.KEY], r["num_atualizacoes"]) for r in top] == [(1, 9, 3), (2, 3, 2)]


def test_scd2_intervals(customers):
    df = customers(
        [
            customer_row(1, updated=dt.date(2020, 1, 1)),
            customer_row(1, updated=dt.date(2020, 1, 1)),
            customer_row(1, updated=dt.date(2021, 1, 1), income=2.0),
            customer_row(1, updated=dt.date(2021, 1, 1), income=3.0),
            customer_row(1, updated=None),
        ]
    )
    rows = history.scd2_history(df).orderBy("valid_from", S.INCOME).collect()
    assert [(r["valid_from"], r["valid_to"], r["is_current"]) for r in rows] == [
        (dt.date(2020, 1, 1), dt.date(2021, 1, 1), False),
        (dt.date(2021, 1, 1), None, True),
        (dt.date(2021, 1, 1), None, True),
    ]


def test_tied_on_latest_counts_repeats_and_distinct_rows(customers):
    df = customers(
        [
            customer_row(1, income=1.0),
            customer_row(1, income=1.0),
            customer_row(1, income=2.0),
            customer_row(2, income=1.0),
            customer_row(2, income=1.0),
        ]
    )
    rows = history.customers_tied_on_latest(df).collect()
    assert [(r[S.KEY], r["num_linhas"], r["num_distintas"]) for r in rows] == [(1, 3, 2)]
