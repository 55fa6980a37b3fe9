"""Role views, duplicate clusters and approximate aggregates."""

import random

import pytest
from pyspark.sql import functions as F

from lakecurate import schema as S
from lakecurate.plans import jobs
from lakecurate.operators import access, clusters, sketches
from made_up_rows import customer_row


@pytest.fixture
def policy(spark):
    columns = spark.createDataFrame(
        [
            ("ops", "t", "cod_cliente"),
            ("ops", "t", "nm_pais_cliente"),
            ("ops", "t", "cod_cliente"),
            ("all", "t", "vl_renda"),
            ("noscope", "t", "cod_cliente"),
        ],
        "perfil string, tabela string, coluna string",
    )
    rows = spark.createDataFrame([("ops", "Brasil"), ("all", "*")], "perfil string, nm_pais_cliente string")
    return columns, rows


def test_role_sees_its_countries_and_columns_only(customers, policy):
    df = customers([customer_row(1, country="Brasil"), customer_row(2, country="Chile"), customer_row(3, country=" Brasil")])
    view = access.role_view(df, "t", *policy, "ops")
    assert view.columns == ["cod_cliente", "nm_pais_cliente"]
    assert [r[0] for r in view.collect()] == [1]


def test_star_scope_sees_every_row(customers, policy):
    df = customers([customer_row(1, country="Brasil"), customer_row(2, country=None)])
    view = access.role_view(df, "t", *policy, "all")
    assert view.columns == ["vl_renda"] and view.count() == 2


def test_unknown_role_or_missing_scope_gets_nothing(customers, policy):
    df = customers([customer_row(1, country="Brasil")])
    assert access.role_view(df, "t", *policy, "intruder").count() == 0
    assert access.role_view(df, "t", *policy, "noscope").count() == 0
    assert access.role_view(df, "other_table", *policy, "ops").count() == 0


def test_views_read_the_stored_table_and_skip_empty_grants(spark, customers, policy, tmp_path):
    path, countries = str(tmp_path / "t"), str(tmp_path / "countries")
    customers([customer_row(1, country="Brasil"), customer_row(2, country="Chile")]).write.parquet(path)
    columns, rows = policy
    rows.write.parquet(countries)
    absent = spark.createDataFrame([("lost", "t", "no_such_column")], columns.schema)
    published = jobs.publish_role_views(spark, {"t": path}, columns.unionByName(absent), countries)
    assert [(role, table) for role, table, _ in published] == [("all", "t"), ("noscope", "t"), ("ops", "t")]
    seen = {role: spark.table(view) for role, _, view in published}
    assert [r["cod_cliente"] for r in seen["ops"].collect()] == [1]
    assert (seen["all"].columns, seen["all"].count(), seen["noscope"].count()) == (["vl_renda"], 2, 0)


def test_a_changed_scope_takes_effect_at_the_next_read(spark, customers, policy, tmp_path):
    path, countries = str(tmp_path / "t"), str(tmp_path / "countries")
    customers([customer_row(1, country="Brasil"), customer_row(2, country="Chile"), customer_row(3, country=None)]).write.parquet(path)
    columns, rows = policy
    rows.write.parquet(countries)
    jobs.publish_role_views(spark, {"t": path}, columns, countries)
    assert spark.table("all_t").count() == 3 and spark.table("ops_t").count() == 1
    changed = spark.createDataFrame([("all", "Chile"), ("ops", "*")], rows.schema)
    changed.write.mode("overwrite").parquet(countries)
    assert spark.table("all_t").count() == 1 and spark.table("ops_t").count() == 3


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    import re

    for key, name, phone, born in rows:
        find(key)
        if phone and re.fullmatch(r"\([0-9]{2}\)[0-9]{5}-[0-9]{4}", phone):
            groups.setdefault(("p", phone), []).append(key)
        if name is not None and born is not None:
            groups.setdefault(("n", " ".join(name.split()).upper(), born), []).append(key)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for key in parent:
        comps.setdefault(find(key), []).append(key)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_duplicate_clusters_match_union_find(customers):
    import datetime as dt

    rng = random.Random(5)
    # made-up people: a few shared phones and shared (name, birth) pairs chain customers together
    phones = ["(11)91111-0000", "(11)92222-0000", "11933330000", None]
    names = ["Ana Silva", "ANA  silva", "Bruno", "Carla "]
    rows = []
    for key in range(1, 60):
        rows.append((key, rng.choice(names), rng.choice(phones + [f"(21)9{key:04d}-0000"]), rng.choice([None, dt.date(1990, 1, 1), dt.date(1991, 1, 1)])))
    df = customers([customer_row(k, name=n, phone=p, born=b) for k, n, p, b in rows])
    got = {r[S.KEY]: (r["cluster_id"], r["tamanho"]) for r in clusters.duplicate_customer_clusters(df).collect()}
    assert got == union_find_clusters(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_aggregates_stay_within_their_bounds(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    log = spark.read.parquet(f"{tables}/cliente_cdc.parquet")
    approx = {r["mes"]: r["clientes_aprox"] for r in sketches.approx_distinct_by_month(log).collect()}
    exact = {
        r["mes"]: r["n"]
        for r in log.groupBy(F.date_format("commit_ts", "yyyy-MM").alias("mes"))
        .agg(F.countDistinct("source_table", "cod_cliente").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    versions = spark.read.parquet(f"{tables}/cadastro_versions.parquet")
    values = sorted(r[0] for r in versions.where("vl_renda is not null").select("vl_renda").collect())
    n = len(values)
    for row in sketches.approx_quantiles(versions).collect():
        rank = sum(1 for v in values if v <= row["valor"])
        assert abs(rank - row["quantil"] * n) <= 0.01 * n

    events = log.select("change_seq", "source_table", "cod_cliente").distinct()
    total = events.count()
    counts = {(r[0], r[1]): r[2] for r in events.groupBy("source_table", "cod_cliente").count().collect()}
    tenth = sorted(counts.values(), reverse=True)[9]
    top = {(r[0], r[1]): r[2] for r in sketches.approx_top_keys(events).collect()}
    assert len(top) <= 10
    assert all(abs(est - counts[k]) <= 0.001 * total for k, est in top.items())
    assert all(k in top for k, c in counts.items() if c > tenth + 0.002 * total)


def test_long_chain_of_links_converges(customers):
    # made-up chain: customer 100 + k shares name and birth with k and a phone with k + 1,
    # so 1 - 101 - 2 - 102 - ... - 40 is one component of 79 customers
    import datetime as dt

    born = dt.date(1990, 1, 1)
    rows = [customer_row(k, name=f"P{k}", phone=f"(11)9{k:04d}-0000", born=born) for k in range(1, 41)]
    rows += [customer_row(100 + k, name=f"P{k}", phone=f"(11)9{k + 1:04d}-0000", born=born) for k in range(1, 40)]
    got = clusters.duplicate_customer_clusters(customers(rows)).collect()
    assert {r["cluster_id"] for r in got} == {1} and {r["tamanho"] for r in got} == {79} and len(got) == 79


def test_role_view_job_publishes_exactly_the_granted_views(spark, data_root):
    from lakecurate.plans import gold as gold_plans
    from lakecurate.plans import registry

    tables_dir = f"{data_root}/sf0.001"
    left = {t.name for t in spark.catalog.listTables()}
    inventory = {(r["perfil"], r["tabela"]): r for r in gold_plans.role_view_job(spark, tables_dir).collect()}
    grants = spark.read.parquet(f"{tables_dir}/perfil_colunas.parquet").select("perfil", "tabela").distinct().collect()
    assert set(inventory) == {(g[0], g[1]) for g in grants}
    assert {t.name for t in spark.catalog.listTables()} <= left
    assert inventory[("tecnico", "bronze_clientes")]["num_linhas"] == registry.bronze_layer(spark, tables_dir).count()
    assert inventory[("operacoes_sul", "gold_clientes")]["num_linhas"] == gold_plans.role_view(spark, tables_dir).count()
    assert inventory[("marketing", "gold_clientes_metricas")]["num_linhas"] == gold_plans.gold_metrics(spark, tables_dir).count()
    assert "vl_renda" not in inventory[("marketing", "gold_clientes_metricas")]["colunas"]
