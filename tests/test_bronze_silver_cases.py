"""Bronze then Silver: which version of a customer stays, and what becomes of its phone."""

import datetime as dt

import pytest
from made_up_rows import customer_row

from lakecurate.operators import cleanse
from lakecurate.plans.jobs import silver


def curated(customers, *versions):
    """Silver of one customer (made up) whose versions are (day of March 2022, phone)."""
    rows = [customer_row(70, "Iracema dos Anjos", phone=p, updated=dt.date(2022, 3, day), number=i) for i, (day, p) in enumerate(versions)]
    return silver(cleanse.bronze(customers(rows), dt.date(2022, 4, 9))).collect()


def test_later_version_wins_whatever_the_row_order(customers):
    versions = [(8, "(85)97310-2264"), (21, "(85)98122-7045"), (15, None)]
    for order in (versions, versions[::-1]):
        (row,) = curated(customers, *order)
        assert (row["nm_cliente"], row["num_telefone_cliente"], row["anomesdia"]) == ("IRACEMA DOS ANJOS", "(85)98122-7045", "20220409")


@pytest.mark.parametrize("phone", ["85973102264", "(85) 97310-2264", "+55(85)97310-2264", "(85)7310-2264", "", None])
def test_newest_phone_out_of_shape_is_null_even_if_an_older_one_was_good(customers, phone):
    (row,) = curated(customers, (2, "(85)97310-2264"), (3, phone))
    assert row["num_telefone_cliente"] is None


def test_versions_of_one_day_leave_a_single_whole_row(customers):
    phones = ["(85)97310-2264", "(85)98122-7045", "(85)99654-3108"]
    (row,) = curated(customers, *((30, p) for p in phones))
    assert row["num_telefone_cliente"] == phones[row["num_casa_cliente"]]
