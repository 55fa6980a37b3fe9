"""Store registrations matched to customers, against a comparison of every pair."""

import datetime as dt
import re
from itertools import product

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakecurate import schema as S
from lakecurate.operators import cdc, matching
from lakecurate.plans import gold
from lakecurate.plans.tables import changes, snapshot, store_registrations
from made_up_rows import customer_row

PHONE = r"\([0-9]{2}\)[0-9]{5}-[0-9]{4}"


def edits(a, b):
    """Edit distance by the plain table of all prefixes."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_matches(stores, registry):
    def read(row):
        name = " ".join((row[S.NAME] or "").split()).upper()
        phone = row[S.PHONE_RAW] or ""
        return name, row[S.BIRTH], phone if re.fullmatch(PHONE, phone) else None

    found = set()
    customers = [(r, *read(r)) for r in registry]
    for row in stores:
        name, born, phone = read(row)
        for customer, other, other_born, other_phone in customers:
            tied = (born and born == other_born) or (phone and phone == other_phone)
            if tied and name and other and edits(name, other) <= 2:
                found.add((row[S.KEY], row["loja"], customer["source_table"], customer[S.KEY], edits(name, other)))
    return found


def test_matches_equal_a_comparison_of_every_pair(spark, data_root):
    for scale in ("sf0.001", "sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        stores = store_registrations(spark, folder).collect()
        registry = cdc.merge(snapshot(spark, folder), changes(spark, folder)).collect()
        got = [tuple(r) for r in gold.store_registration_match(spark, folder).collect()]
        assert len(got) == len(set(got))
        assert set(got) == plain_matches(stores, registry)
        assert got or scale != "sf0.01"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text("ABé😀", min_size=1, max_size=9), min_size=40, max_size=60, unique=True))
def test_no_pair_of_similar_names_is_missed(spark, names):
    table = spark.createDataFrame([("x", n) for n in names], "elo string, nome string")
    got = {(r["nome_loja"], r["nome"], r["distancia"]) for r in matching.similar_names(table, table).collect()}
    assert got == {(a, b, edits(a, b)) for a, b in product(names, names) if edits(a, b) <= 2}


def test_spacing_shared_values_and_missing_names(spark, customers):
    born, other = dt.date(1990, 1, 1), dt.date(1991, 1, 1)
    stores = customers([
        customer_row(1, " joão  SILVA ", phone="(11)91234-5678", born=born),  # shares both, two ways of spacing
        customer_row(2, "JOAO SILV", phone="11 91234-5678", born=born),  # two edits, by birth date alone
        customer_row(3, "JOAO SIL", phone="(11)91234-5678", born=born),  # three edits
        customer_row(4, "JOÃO SILVA", phone="(11)91234-5678", born=other),  # by phone alone
        customer_row(5, "JOÃO SILVA", phone=None, born=None),
        customer_row(6, None),
        customer_row(7, "  "),
    ]).selectExpr("*", "'centro' AS loja")
    registry = customers([customer_row(9, "João Silva"), customer_row(8, None), customer_row(10, "")])
    got = matching.match_registrations(stores, registry.selectExpr("*", "'clientes_pf' AS source_table"))
    assert got.columns == ["cod_loja", "loja", "source_table", "cod_cliente", "distancia"]
    assert sorted((r["cod_loja"], r[S.KEY], r["distancia"]) for r in got.collect()) == [(1, 9, 0), (2, 9, 2), (4, 9, 0)]
    assert matching.match_registrations(stores.limit(0), registry.selectExpr("*", "'a' AS source_table")).isEmpty()
