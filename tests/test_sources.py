"""CSV and Parquet sources and sinks, and catalog registration."""

import datetime as dt
import uuid

import pytest

from lakecurate import schema as S
from lakecurate.operators import cleanse
from lakecurate.sources import catalog, compaction, csv
from lakecurate.schema import CUSTOMER_SCHEMA
from lakecurate.sources.parquet import append_partitioned, overwrite_partitions, read_partitioned
from made_up_rows import customer_row

HEADER = ",".join(S.CUSTOMER_COLUMNS)
# Made-up export lines with typical defects: bad id, bad dates, decimal comma,
# house number "s/n", short and long rows, quoted commas, an empty line body.
LINES = [
    'zz,Ana,Brasil,SP,Rua A,s/n,(11)91234-5678,05/01/2024,2024-02-30,PF,"1,5"',
    '12,"SILVA, ANA",Brasil,SP,Rua B,10,(11)91234-5678,2024-1-5,2024-01-05 10:11:12,PF,3.5',
    "13,Short,Brasil,SP,Rua C,10,x,2024-1-5,2024-01-05",
    "14,Long,Brasil,SP,Rua D,10,x,2024-01-05,2024-01-05,PJ,1.0,extra",
    ",,,,,,,,,,",
    "15, spaced name ,Brasil,SP,Rua E,7,x,2000-01-01,2024-01-05,PF ,2.0",
]


def lines_table(spark):
    rows = [("export_a.csv", 1, HEADER)] + [("export_a.csv", i + 2, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "arquivo string, num_linha int, linha string")


def test_parse_lines_keeps_every_row_and_nulls_bad_fields(spark):
    rows = csv.parse_csv_lines(lines_table(spark)).collect()
    assert len(rows) == len(LINES)
    bad, quoted, short, long_, empty, spaced = rows
    assert bad[S.KEY] is None and bad[S.HOUSE_NUMBER] is None and bad[S.INCOME] is None
    assert bad[S.BIRTH] is None and bad[S.UPDATED] is None and bad[S.NAME] == "Ana"
    assert quoted[S.NAME] == "SILVA, ANA"
    assert quoted[S.BIRTH] == dt.date(2024, 1, 5) and quoted[S.UPDATED] == dt.date(2024, 1, 5)
    assert short[S.PERSON_TYPE] is None and short[S.INCOME] is None and short[S.UPDATED] == dt.date(2024, 1, 5)
    assert long_[S.PERSON_TYPE] == "PJ" and long_[S.INCOME] == 1.0
    assert all(v is None for v in empty)
    assert spaced[S.NAME] == " spaced name " and spaced[S.PERSON_TYPE] == "PF "


def test_file_reader_agrees_with_line_parser(spark, tmp_path):
    (tmp_path / "export_a.csv").write_text("\n".join([HEADER] + LINES) + "\n", encoding="utf-8")
    from_files = csv.read_csv_typed(spark, str(tmp_path)).collect()
    from_lines = csv.parse_csv_lines(lines_table(spark)).collect()
    assert sorted(map(tuple, from_files), key=repr) == sorted(map(tuple, from_lines), key=repr)


def test_reject_report_names_failed_fields(spark):
    report = {r["num_linha"]: r for r in csv.csv_reject_report(lines_table(spark)).collect()}
    assert report[2]["campos_invalidos"] == ["cod_cliente", "num_casa_cliente", "dt_nascimento_cliente", "dt_atualizacao", "vl_renda"]
    assert report[2]["num_campos"] == 11
    assert 3 not in report
    assert report[4]["num_campos"] == 9 and report[4]["campos_invalidos"] == []
    assert report[5]["num_campos"] == 12
    assert 6 not in report
    assert 7 not in report


def _bronze(customers, day):
    return cleanse.bronze(customers([customer_row(1), customer_row(2), customer_row(2)]), day)


def test_append_never_replaces_and_overwrite_replaces_only_its_day(customers, tmp_path):
    day1, day2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    appended, rerun = str(tmp_path / "append"), str(tmp_path / "rerun")
    spark = customers([]).sparkSession
    for path in (appended, rerun):
        append_partitioned(_bronze(customers, day1), path)
        append_partitioned(_bronze(customers, day2), path)
    append_partitioned(_bronze(customers, day2), appended)
    overwrite_partitions(_bronze(customers, day2), rerun)
    count = lambda p: {r[0]: r[1] for r in read_partitioned(spark, p).groupBy(S.RUN_DATE).count().collect()}
    assert count(appended) == {"20250101": 3, "20250102": 6}
    assert count(rerun) == {"20250101": 3, "20250102": 3}
    assert dict(read_partitioned(spark, rerun).dtypes)[S.RUN_DATE] == "string"


def test_register_partitions_is_idempotent(customers, tmp_path):
    spark = customers([]).sparkSession
    path = str(tmp_path / "silver")
    append_partitioned(_bronze(customers, dt.date(2025, 1, 1)), path)
    table = f"t_{uuid.uuid4().hex[:10]}"
    catalog.create_partitioned_table(spark, table, path, S.CURATED_SCHEMA, [S.RUN_DATE])
    assert spark.table(table).count() == 0
    catalog.register_partitions(spark, table)
    append_partitioned(_bronze(customers, dt.date(2025, 1, 2)), path)
    catalog.register_partitions(spark, table, [{S.RUN_DATE: "20250102"}])
    catalog.register_partitions(spark, table)
    counts = {r[0]: r[1] for r in spark.table(table).groupBy(S.RUN_DATE).count().collect()}
    assert counts == {"20250101": 3, "20250102": 3}


def test_full_load_tags_tables_with_one_load_time(customers):
    from lakecurate.sources.jdbc import tag_full_load

    pf = customers([customer_row(1), customer_row(2)])
    pj = customers([customer_row(3, person_type="PJ")])
    loaded = tag_full_load({"clientes_pf": pf, "clientes_pj": pj}, dt.datetime(2024, 1, 1, 3))
    rows = sorted((r[S.KEY], r[S.SOURCE_TABLE], r[S.SNAPSHOT_TS]) for r in loaded.collect())
    assert rows == [
        (1, "clientes_pf", dt.datetime(2024, 1, 1, 3)),
        (2, "clientes_pf", dt.datetime(2024, 1, 1, 3)),
        (3, "clientes_pj", dt.datetime(2024, 1, 1, 3)),
    ]


# Fields made up for the test: none is written in its declared form.
WRONG = {
    "dt_atualizacao": ["2024", "2024-05", "2024-01-05 lixo", "2024-02-30"],
    "num_casa_cliente": ["\uff11\uff12", "1.0", "s/n"],
    "vl_renda": ["1e3", "1.5d", "NaN", "Infinity", "1,5"],
}


def test_values_in_another_form_are_null_and_reported(spark):
    names = CUSTOMER_SCHEMA.fieldNames()
    good = dict.fromkeys(names, "") | {"cod_cliente": "7", "dt_atualizacao": "2024-1-5 10:20:30", "num_casa_cliente": "-3", "vl_renda": "12.50"}
    cases = [(None, good)] + [(field, good | {field: value}) for field, values in WRONG.items() for value in values]
    lines = [("f.csv", i + 2, ",".join(f'"{v}"' if "," in v else v for v in row.values())) for i, (_, row) in enumerate(cases)]
    table = spark.createDataFrame(lines, "arquivo string, num_linha int, linha string")
    first, *others = csv.parse_csv_lines(table).collect()
    assert (str(first["dt_atualizacao"]), first["num_casa_cliente"], first["vl_renda"]) == ("2024-01-05", -3, 12.5)
    assert [row[field] for row, (field, _) in zip(others, cases[1:])] == [None] * len(others)
    report = {r["num_linha"]: r["campos_invalidos"] for r in csv.csv_reject_report(table).collect()}
    assert report == {i + 2: [field] for i, (field, _) in enumerate(cases) if field}


def test_only_the_declared_date_form_is_read(spark):
    # Made-up dates: the first three are in the declared form.
    dates = ["2024-1-5", "2024-01-05 9:30", "2024-01-05 23:59:59.5", "2024-01-05T10:00:00", "2024-01-05 10:00Z", "2024-01-05 99:99", "2024-01-05 ", "2024-02-30"]
    lines = [("a.csv", i + 2, f"1,Ana,Brasil,SP,Rua A,1,x,{date},,PF,1") for i, date in enumerate(dates)]
    table = spark.createDataFrame(lines, "arquivo string, num_linha int, linha string")
    assert [r[S.BIRTH] for r in csv.parse_csv_lines(table).collect()] == [dt.date(2024, 1, 5)] * 3 + [None] * 5
    assert {r["num_linha"]: r["campos_invalidos"] for r in csv.csv_reject_report(table).collect()} == {n: [S.BIRTH] for n in range(5, 10)}


def files_of(root):
    return sorted(str(p.relative_to(root)) for p in root.glob("d=*/t=*/*.parquet"))


@pytest.mark.parametrize("stops_after", [None, 0, 1, 3, 6])
def test_compaction_keeps_every_row_also_when_interrupted(spark, tmp_path, monkeypatch, stops_after):
    rows = [(i % 7, day, table) for i in range(60) for day, table in (("20240101", "a"), ("20240102", "a"), ("20240102", "b"))]
    df, root = spark.createDataFrame(rows, "n int, d string, t string"), tmp_path / "bronze"
    for i in range(4):
        df.where(f"n % 4 = {i} AND (t = 'a' OR n = 0)").coalesce(1).write.mode("append").partitionBy("d", "t").parquet(str(root))
    told = sorted(map(tuple, spark.read.schema(df.schema).parquet(str(root)).collect()))
    single = [f for f in files_of(root) if "t=b" in f]
    if stops_after is not None:
        moves, move = [], compaction._Files.move

        def lost(self, path, folder):
            if len(moves) >= stops_after:
                raise OSError("made up for the test: the run is lost here")
            moves.append(path)
            move(self, path, folder)

        with monkeypatch.context() as broken:
            broken.setattr(compaction._Files, "move", lost)
            with pytest.raises(OSError):
                compaction.compact_partitions(spark, str(root), df.schema, ["d", "t"])
        # More rows land before the job runs again.
        late = spark.createDataFrame([(99, "20240101", "a")], df.schema)
        late.write.mode("append").partitionBy("d", "t").parquet(str(root))
        told = sorted([*told, (99, "20240101", "a")])
    for _ in range(2):
        compaction.compact_partitions(spark, str(root), df.schema, ["d", "t"])
        assert sorted(map(tuple, spark.read.schema(df.schema).parquet(str(root)).collect())) == told
    found = files_of(root)
    assert len(found) == 3 and set(single) < set(found)
    compaction.compact_partitions(spark, str(root), df.schema, ["d", "t"])
    assert files_of(root) == found
