"""Contact list, Silver standard, drift between runs, access review and marketing extract, on made-up rows."""

import datetime as dt
import math

import pytest

from lakecurate import schema as S
from lakecurate.functions.columns import without_accents
from lakecurate.operators import access, drift, gold, history
from lakecurate.plans import jobs
from lakecurate.sources.parquet import append_partitioned, read_partitioned
from made_up_rows import customer_row


@pytest.fixture
def silver(spark):
    def make(*rows):
        return spark.createDataFrame([customer_row(**values) + (run,) for run, values in rows], S.CURATED_SCHEMA)

    return make


@pytest.fixture
def scopes(spark):
    rows = [("sul", "Brasil"), ("sul", "São Tomé"), ("norte", "Brasil"), ("todos", "*"), ("x", "Peru"), ("x", "PERÚ")]
    return spark.createDataFrame(rows, "perfil string, nm_pais_cliente string")


def test_a_phone_is_one_phone_in_every_spelling(customers):
    day = lambda n: dt.date(2024, 1, n)
    spelled = ["(11)91234-5678", "11912345678", "+55 11 91234-5678", "（１１）９１２３４-５６７８", "(11)91234-5678\n"]
    rows = [customer_row(1, phone=p, updated=day(i + 1)) for i, p in enumerate(spelled)]
    rows += [customer_row(1, phone="(21)91234-5678", updated=day(5)), customer_row(1, phone="(31)91234-5678", updated=None)]
    rows += [customer_row(2, phone=p) for p in (None, "", "1234-5678", "5511912345", "99911912345678")]
    rows += [customer_row(3, phone="55912345678", updated=None)]
    found = {tuple(r) for r in history.contact_list(customers(rows)).collect()}
    assert found == {
        (1, "(11)91234-5678", 5, day(1), day(5), True),
        (1, "(21)91234-5678", 1, day(5), day(5), True),
        (1, "(31)91234-5678", 1, None, None, False),
        (3, "(55)91234-5678", 1, None, None, True),
    }


def test_accents_go_and_other_letters_stay(spark):
    text = spark.createDataFrame([("São Çédille é Øß 李",)], "t string")
    assert text.select(without_accents("t")).first()[0] == "Sao Cedille e Øß 李"


def files_of(path, run):
    return {(f.name, f.stat().st_mtime_ns) for f in (path / f"{S.RUN_DATE}={run}").glob("*.parquet")}


def test_silver_meets_one_standard_and_then_stays(spark, silver, scopes, tmp_path):
    path, review = tmp_path / "silver", str(tmp_path / "review")
    append_partitioned(
        silver(
            ("20241201", dict(key=1, name="ana ", country=" sao  TOME", person_type=" pf", phone="123")),
            ("20241201", dict(key=1, name="ANA ", country="São Tomé", person_type="PF", phone=None)),
            ("20241201", dict(key=2, country="peru", person_type="XX")),
            ("20241202", dict(key=1, country="Brasil")),
            ("20241202", dict(key=3, country=None, person_type=None)),
        ),
        str(path),
    )
    untouched = files_of(path, "20241202")
    seen = []
    for _ in range(2):
        jobs.standardise_silver(scopes, str(path), review)
        rows = read_partitioned(spark, str(path)).select(S.RUN_DATE, S.KEY, S.NAME, S.COUNTRY, S.PERSON_TYPE, S.PHONE)
        seen.append(sorted(map(tuple, rows.collect())))
        assert [r[S.COUNTRY] for r in spark.read.parquet(review).collect()] == ["peru"]
        seen.append(files_of(path, "20241201"))
    phone = "(11)91234-5678"
    assert seen[0] == [
        ("20241201", 1, "ANA ", "São Tomé", "PF", None),
        ("20241201", 2, "ANA", "peru", "XX", phone),
        ("20241202", 1, "ANA", "Brasil", "PF", phone),
        ("20241202", 3, "ANA", None, None, phone),
    ]
    assert seen[:2] == seen[2:] and files_of(path, "20241202") == untouched


def test_drift_is_measured_against_the_run_before(silver):
    born = [dt.date(1990, 1, d) for d in (1, 2, 3, 4)]
    rows = [("20241201", dict(country=c, born=b, income=i, city=None)) for c, b, i in zip("AABB", born, (1.0, 2.0, 3.0, math.nan))]
    rows += [("20241205", dict(country=c, born=b, income=i)) for c, b, i in zip(["A", "C", None, None], born[2:] * 2, (2.0, 2.0, 9.0, None))]
    found = {r["coluna"]: tuple(r)[3:] for r in drift.run_drift(silver(*rows)).collect()}
    assert len(found) == 6 and found[S.CITY] == (0.0, 1.0, None)
    assert found[S.COUNTRY] == (0.5, 0.0, 0.5)  # A 1/2 and 1/2, B 1/2 and 0, C 0 and 1/2
    assert found[S.BIRTH] == (0.0, 0.0, 0.5)
    assert found[S.PERSON_TYPE] == (0.0, 0.0, 0.0)
    assert found[S.INCOME] == (0.25, 0.0, pytest.approx(0.25))  # up to 1.0, 3.0 and 9.0: 1/4, 1/12 and 1/4


def test_a_single_run_has_no_drift(silver):
    assert drift.run_drift(silver(("20241201", {}))).count() == 0


def test_access_review_counts_customers_behind_each_grant(spark, customers, scopes):
    table = customers(
        [
            customer_row(1, country="Brasil", income=None),
            customer_row(1, country="Brasil", income=5.0),
            customer_row(1, country="Chile", phone=None),
            customer_row(2, country="brasil"),
            customer_row(3, country=None),
        ]
    )
    grants = [(role, "t", S.INCOME) for role in ("sul", "sul", "todos", "nobody")] + [("sul", "t", "absent"), ("sul", "other", S.INCOME)]
    columns = spark.createDataFrame(grants, "perfil string, tabela string, coluna string")
    found = {tuple(r) for r in access.access_review({"t": table}, columns, scopes).collect()}
    assert found == {("sul", "t", S.INCOME, 1, 3), ("todos", "t", S.INCOME, 3, 3), ("nobody", "t", S.INCOME, 0, 3)}


def test_small_groups_are_published_only_in_wider_ones(spark):
    def people(n, country, city, kind, age, income=100.0):
        return [(country, city, kind, age, income)] * n

    rows = people(10, "A", "x", "PF", 35) + people(6, "A", "y", "PF", 31) + people(5, "A", "z", "PF", 39, None)
    rows += people(9, "A", "x", "PJ", None) + people(1, "A", None, None, None) + people(9, "B", "x", "PF", -1)
    view = spark.createDataFrame(rows, f"{S.COUNTRY} string, {S.CITY} string, {S.PERSON_TYPE} string, {S.AGE} bigint, {S.INCOME} double")
    assert {tuple(r) for r in gold.publishable_groups(view).collect()} == {
        (1, "A", "x", "PF", 30, 10, 100.0),
        (2, "A", None, "PF", 30, 11, None),
        (4, "A", None, None, None, 10, 100.0),
    }
    assert gold.publishable_groups(view.limit(0)).count() == 0
