"""Master records against a plain union-find, and the ETL seen through its catalog tables."""

from collections import defaultdict

from lakecurate.plans import gold, layers
from lakecurate.plans.tables import csv_lines, silver_runs, snapshot, store_registrations
from oracle import normalise

PHONE = r"\([0-9]{2}\)[0-9]{5}-[0-9]{4}"


def plain_masters(rows):
    """The smallest id of each row's customer, by merging rows that share a link value one at a time."""
    import re

    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for row in rows:
        links = []
        if row["telefone_cliente"] and re.fullmatch(PHONE, row["telefone_cliente"], re.ASCII):
            links.append(row["telefone_cliente"])
        name = " ".join((row["nm_cliente"] or "").split()).upper()
        if name and row["dt_nascimento_cliente"]:
            links.append((name, row["dt_nascimento_cliente"]))
        root(row["cod_cliente"])
        for link in links:
            low, high = sorted((root(row["cod_cliente"]), root(first.setdefault(link, row["cod_cliente"]))))
            parent[high] = low
    return [root(row["cod_cliente"]) for row in rows]


def test_master_records_match_union_find(spark, data_root):
    for scale in ("sf0.001", "odd"):
        folder = f"{data_root}/{scale}"
        rows = [r.asDict() | {"loja": None} for r in snapshot(spark, folder).collect()]
        rows += [r.asDict() for r in store_registrations(spark, folder).collect()]
        customers = defaultdict(list)
        for master, row in zip(plain_masters(rows), rows):
            customers[master].append(row)
        got = {r["cod_mestre"]: r for r in gold.customer_golden_record_job(spark, folder).collect()}
        assert got.keys() == customers.keys()
        for master, members in customers.items():
            assert got[master]["num_registros"] == len(members)
            assert got[master]["num_lojas"] == len({m["loja"] for m in members} - {None})
            dates = [m["dt_atualizacao"] for m in members if m["dt_atualizacao"]]
            newest = [m for m in members if m["dt_atualizacao"] == max(dates, default=None)]
            least = min(m["cod_cliente"] for m in newest)
            columns = [c for c in got[master].asDict() if c not in ("cod_mestre", "num_registros", "num_lojas")]
            image = lambda row: tuple(normalise(row[c]) for c in columns)
            assert image(got[master]) in [image(m) for m in newest if m["cod_cliente"] == least]


def test_etl_run_is_visible_through_the_catalog_tables(spark, data_root):
    folder = f"{data_root}/odd"
    seen = {(r["tabela"], r["anomesdia"]): r["num_linhas"] for r in layers.etl_catalog_job(spark, folder).collect()}
    lines = csv_lines(spark, folder).where("num_linha > 1").count()
    stored = {("tb_cliente", r["anomesdia"]): r["count"] for r in silver_runs(spark, folder).groupBy("anomesdia").count().collect()}
    new = seen.pop(("tb_cliente", "20250101"))
    assert seen.pop(("tabela_cliente_landing", "20250101")) == lines and 0 < new <= lines
    assert seen == stored
    assert not [t for t in spark.catalog.listTables() if t.name.startswith(("tb_cliente", "tabela_cliente"))]
