"""Rows for the tests: customers, phones and change events made up here."""

import datetime as dt


def customer_row(
    key=1,
    name="ANA",
    country=None,
    city="SP",
    street="Rua A",
    number=10,
    phone="(11)91234-5678",
    born=dt.date(1990, 1, 1),
    updated=dt.date(2024, 1, 1),
    person_type="PF",
    income=1000.0,
):
    return (key, name, country, city, street, number, phone, born, updated, person_type, income)


def change_row(seq, op, commit, key, ingest=None, file="f0", table="clientes_pf", name="ANA", phone="(11)91234-5678"):
    commit_ts = dt.datetime.fromisoformat(commit)
    ingest_ts = dt.datetime.fromisoformat(ingest) if ingest else commit_ts + dt.timedelta(seconds=5)
    image = (name, "Brasil", "SP", "Rua A", 10, phone, dt.date(1990, 1, 1), commit_ts.date(), "PF", 100.0)
    if op == "D":
        image = (None,) * 10
    return (seq, op, commit_ts, ingest_ts, file, table, key) + image
