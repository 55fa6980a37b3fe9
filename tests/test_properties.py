"""Property tests: invariants that hold for any input."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakecurate import schema as S
from lakecurate.operators import cdc, quality
from made_up_rows import change_row, customer_row

AS_OF = dt.date(2025, 1, 1)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.builds(
        lambda key, name, phone, born, updated, person_type: customer_row(
            key, name=name, phone=phone, born=born, updated=updated, person_type=person_type
        ),
        st.integers(1, 5),
        st.sampled_from([None, "", "ANA"]),
        st.sampled_from([None, "(11)91234-5678", "11912345678"]),
        st.sampled_from([None, dt.date(1990, 1, 1), dt.date(2030, 1, 1)]),
        st.sampled_from([None, dt.date(2024, 1, 1), dt.date(2030, 1, 1)]),
        st.sampled_from([None, "PF", "PJ", "pf"]),
    ),
    min_size=0,
    max_size=25,
)


@SLOW
@given(rows=rows_strategy)
def test_valid_plus_invalid_is_total(spark, rows):
    df = spark.createDataFrame(rows, S.CUSTOMER_SCHEMA)
    row = quality.quality_summary(quality.quality_report(df, quality.customer_rules(AS_OF, S.PHONE_RAW))).first()
    assert row["total_registros"] == len(rows)
    if row["registros_validos"] is not None:
        assert row["registros_validos"] + row["registros_invalidos"] == row["total_registros"]


events_strategy = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["I", "U", "D"]), st.integers(0, 6)),
    min_size=1,
    max_size=30,
)


@SLOW
@given(events=events_strategy, seed=st.integers(0, 10_000), parts=st.integers(1, 4))
def test_merge_ignores_order_split_and_replay(spark, events, seed, parts):
    import random

    log = [
        change_row(seq, op, f"2024-01-0{day + 1} 00:00:00", key, name=f"N{seq}")
        for seq, (key, op, day) in enumerate(events, start=1)
    ]
    expected = sorted(map(tuple, cdc.live_state(spark.createDataFrame(log, S.CDC_SCHEMA)).collect()), key=repr)
    shuffled = log[:]
    random.Random(seed).shuffle(shuffled)
    chunks = [shuffled[i::parts] for i in range(parts)] + [shuffled[: len(shuffled) // 2]]
    state = None
    for chunk in chunks:
        if not chunk:
            continue
        batch = cdc.log_events(spark.createDataFrame(chunk, S.CDC_SCHEMA))
        state = batch if state is None else cdc.apply_changes(state, batch)
    got = sorted(map(tuple, cdc.live_rows(state).collect()), key=repr)
    assert got == expected
