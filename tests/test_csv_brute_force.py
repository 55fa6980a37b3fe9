"""CSV queries against a brute-force reading with Python's csv module and the
declared field rules, over every export line of the tables."""

import csv
import datetime as dt
import re

import duckdb
import pytest

from lakecurate import schema as S
from lakecurate.sources import csv as lake_csv

INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( (?:[01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?")


def parse_date(text):
    m = DATE.fullmatch(text)
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def typed(column, text):
    if text is None or text == "":
        return None
    if column in (S.KEY, S.HOUSE_NUMBER):
        return int(text) if INTEGER.fullmatch(text) else None
    if column == S.INCOME:
        return float(text) if DECIMAL.fullmatch(text) else None
    if column in (S.BIRTH, S.UPDATED):
        return parse_date(text)
    return text


def data_lines(tables_dir):
    path = f"{tables_dir}/cadastro_csv.parquet"
    return duckdb.connect().execute(f"SELECT arquivo, num_linha, linha FROM '{path}' WHERE num_linha > 1").fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_typed_scan_matches_brute_force(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    expected = []
    for _, _, line in data_lines(tables_dir):
        fields = next(csv.reader([line]))
        fields = (fields + [None] * 11)[:11]
        expected.append(tuple(typed(c, v) for c, v in zip(S.CUSTOMER_COLUMNS, fields)))
    got = [tuple(r) for r in lake_csv.parse_csv_lines(spark.read.parquet(f"{tables_dir}/cadastro_csv.parquet")).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reject_report_matches_brute_force(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    checked = {S.KEY, S.HOUSE_NUMBER, S.INCOME, S.BIRTH, S.UPDATED}
    expected = {}
    for name, number, line in data_lines(tables_dir):
        fields = next(csv.reader([line]))
        failed = [
            c
            for i, c in enumerate(S.CUSTOMER_COLUMNS)
            if c in checked and i < len(fields) and fields[i] != "" and typed(c, fields[i]) is None
        ]
        if len(fields) != 11 or failed:
            expected[(name, number)] = (len(fields), failed)
    report = lake_csv.csv_reject_report(spark.read.parquet(f"{tables_dir}/cadastro_csv.parquet")).collect()
    got = {(r["arquivo"], r["num_linha"]): (r["num_campos"], list(r["campos_invalidos"])) for r in report}
    assert got == expected


PHONE = re.compile(r"\([0-9]{2}\)[0-9]{5}-[0-9]{4}")


def _ascending_nulls_first(value):
    return (0,) if value is None else (1, value)


def current_row_order(row):
    """Newest update date first (NULL dates last), then the other columns ascending, NULLs first."""
    date = row[8]
    newest = (1, dt.date.max.toordinal() - date.toordinal()) if date is not None else (2,)
    return (newest, tuple(_ascending_nulls_first(v) for i, v in enumerate(row) if i not in (0, 8)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_etl_job_silver_matches_brute_force(spark, data_root, scale):
    from lakecurate.plans import layers

    tables_dir = f"{data_root}/{scale}"
    parsed = []
    for _, _, line in data_lines(tables_dir):
        fields = (next(csv.reader([line])) + [None] * 11)[:11]
        parsed.append([typed(c, v) for c, v in zip(S.CUSTOMER_COLUMNS, fields)])
    by_key = {}
    for row in parsed:
        row[1] = row[1].upper() if row[1] is not None else None
        by_key.setdefault(row[0], []).append(row)
    expected = []
    for rows in by_key.values():
        best = list(min(rows, key=current_row_order))
        best[6] = best[6] if best[6] is not None and PHONE.fullmatch(best[6]) else None
        expected.append(tuple(best) + ("20250101",))
    got = [tuple(r) for r in layers.etl_job(spark, tables_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_analysis_job_matches_brute_force(spark, data_root, scale):
    from collections import Counter

    from lakecurate.plans import layers

    tables_dir = f"{data_root}/{scale}"
    rows = []
    for _, _, line in data_lines(tables_dir):
        fields = (next(csv.reader([line])) + [None] * 11)[:11]
        rows.append([typed(c, v) for c, v in zip(S.CUSTOMER_COLUMNS, fields)])
    counts = Counter(r[0] for r in rows)
    # most rows first; ties to the lower id, the NULL-id group after all ids
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] if kv[0] is not None else 0))[:5]
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    current = [min(versions, key=current_row_order) for versions in by_key.values()]
    ages = [(dt.date(2025, 1, 1) - r[7]).days // 365.25 for r in current if r[7] is not None]
    got = layers.analysis_job(spark, tables_dir).orderBy("posicao").collect()
    assert [(r["cod_cliente"], r["num_atualizacoes"]) for r in got] == ranked
    assert [r["posicao"] for r in got] == list(range(1, len(ranked) + 1))
    mean = got[0]["idade_media"]
    assert all(r["idade_media"] == mean for r in got)
    assert mean == pytest.approx(sum(ages) / len(ages), abs=1e-9)
