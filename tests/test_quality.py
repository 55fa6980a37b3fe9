"""Quality rules: the truth table of the eight rules, score, verdict and summary."""

import datetime as dt

import pytest

from lakecurate import schema as S
from lakecurate.operators import quality
from made_up_rows import customer_row

AS_OF = dt.date(2025, 1, 1)
FLAGS = [
    "is_nome_preenchido",
    "is_endereco_minimo",
    "has_contato",
    "is_telefone_valido",
    "is_dt_nascimento_valida",
    "is_tp_pessoa_valido",
    "is_consistente",
    "is_atual",
]


def rules():
    return quality.customer_rules(AS_OF, phone=S.PHONE_RAW)

# (change from the base row, rules that fail, score, verdict); None = undecided.
CASES = [
    ({}, [], 8, True),
    ({"name": None}, ["is_nome_preenchido"], 7, False),
    ({"street": None}, ["is_endereco_minimo"], 7, False),
    ({"phone": None}, ["has_contato"], 7, False),
    ({"phone": "11912345678"}, ["is_telefone_valido"], 7, False),
    ({"born": dt.date(2030, 1, 1)}, ["is_dt_nascimento_valida"], 7, False),
    ({"born": None}, ["is_consistente"], 7, False),
    ({"born": None, "person_type": "PJ"}, [], 8, True),
    ({"person_type": "pf"}, ["is_tp_pessoa_valido"], 7, False),
    ({"person_type": None}, [], None, None),
    ({"person_type": None, "name": None}, ["is_nome_preenchido"], None, False),
    ({"updated": None}, ["is_atual"], 7, False),
    ({"updated": dt.date(2030, 1, 1)}, ["is_atual"], 7, False),
    ({"updated": dt.date(1995, 1, 1)}, [], 8, True),
    ({"name": ""}, [], 8, True),
]


@pytest.fixture(scope="module")
def report(spark):
    rows = [customer_row(i, **change) for i, (change, _, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, S.CUSTOMER_SCHEMA)
    return quality.quality_report(df, rules()).orderBy(S.KEY).collect()


@pytest.mark.parametrize("index", range(len(CASES)))
def test_truth_table(report, index):
    change, failing, score, verdict = CASES[index]
    row = report[index]
    failed = [f for f in FLAGS if row[f] is False]
    assert failed == failing
    assert row[quality.SCORE] == score
    assert row[quality.VERDICT] == verdict
    if "person_type" in change and change["person_type"] is None:
        assert row["is_tp_pessoa_valido"] is None


def test_summary_of_truth_table(spark):
    rows = [customer_row(i, **change) for i, (change, _, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, S.CUSTOMER_SCHEMA)
    summary = quality.quality_summary(quality.quality_report(df, rules())).first()
    assert summary["total_registros"] == 15
    assert summary["registros_validos"] == 4
    assert summary["registros_invalidos"] == 11
    assert summary["avg_quality_score"] == pytest.approx(95 / 13)
    assert summary["pct_telefone_valido"] == pytest.approx(14 / 15)
    assert summary["pct_endereco_completo"] == pytest.approx(14 / 15)
    assert summary["pct_com_contato"] == pytest.approx(14 / 15)
    assert summary["dt_referencia"] is not None


def test_summary_of_empty_input(spark):
    df = spark.createDataFrame([], S.CUSTOMER_SCHEMA)
    row = quality.quality_summary(quality.quality_report(df, rules())).first()
    assert row["total_registros"] == 0
    for name in ["registros_validos", "registros_invalidos", "avg_quality_score", "pct_telefone_valido"]:
        assert row[name] is None
    assert row["dt_referencia"] is not None


def test_only_undecided_verdicts_sum_to_null(spark):
    df = spark.createDataFrame([customer_row(1, person_type=None)], S.CUSTOMER_SCHEMA)
    row = quality.quality_summary(quality.quality_report(df, rules())).first()
    assert row["registros_validos"] is None and row["registros_invalidos"] == 1


def test_phone_with_trailing_newline_fails(spark):
    # made-up phone values for the test
    df = spark.createDataFrame(
        [customer_row(1, phone="(11)91234-5678\n"), customer_row(2, phone="(11)９1234-5678")], S.CUSTOMER_SCHEMA
    )
    rule = [r for r in rules() if r.name == "is_telefone_valido"][0]
    assert [r[rule.name] for r in quality.with_single_rule(df, rule).orderBy(S.KEY).collect()] == [False, False]


def test_rule_failures_and_quarantine(spark):
    rows = [customer_row(i, **change) for i, (change, _, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, S.CUSTOMER_SCHEMA)
    report = quality.quality_report(df, rules())
    failures = {
        r["regra"]: (r["dimensao"], r["num_falhas"], r["num_nulos"])
        for r in quality.rule_failures(report, rules()).collect()
    }
    assert failures["is_tp_pessoa_valido"] == ("validade", 1, 2)
    assert failures["is_atual"] == ("atualidade", 2, 0)
    assert len(failures) == 8
    quarantined = quality.quarantine(report, rules(), S.CUSTOMER_COLUMNS).orderBy(S.KEY).collect()
    assert len(quarantined) == 11
    assert all(r["regras_falhas"] or r["regras_indefinidas"] for r in quarantined)
    undecided = [r for r in quarantined if r["regras_indefinidas"]]
    assert [r["regras_indefinidas"] for r in undecided] == [["is_tp_pessoa_valido"]] * 2
