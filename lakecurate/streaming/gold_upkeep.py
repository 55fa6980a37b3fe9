"""Gold kept current from new change events alone.

A batch of events touches some customers.  Their Gold rows are made anew, and
each group's figures follow by adding the new rows and taking away the old ones,
so neither the other customers nor the rest of a group are read again.  Both
Gold tables get one partition per batch; a customer's or group's newest row is
the current one.

A batch may hold several landing days.  The figures of every group are told
after each day that changed it, whichever way the days were dealt into batches.
Sums are kept as whole and decimal numbers, so that taking away a row undoes
adding it exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate import schema as S
from lakecurate.functions.columns import utc_date
from lakecurate.operators.cdc import EVENT_COLUMNS
from lakecurate.operators.gold import METRIC_COLUMNS, VIEW_COLUMNS, curate_state, with_age_and_score
from lakecurate.operators.quality import SCORE
from lakecurate.session import resolve_as_of
from lakecurate.sources.parquet import stored
from lakecurate.streaming.batches import BATCH, complete_batches, read_batches, write_batch
from lakecurate.streaming.changes import first_copies
from lakecurate.streaming.ledger import EventLedger
from lakecurate.streaming.state import FULL_LOAD, full_load_events

CUSTOMERS, METRICS, LEDGER = "gold_clientes", "gold_clientes_metricas", "eventos_aplicados"
DAY = "dia"
GROUP = [S.COUNTRY, S.PERSON_TYPE]
INCOME_TYPE = "decimal(28,6)"

# What decides the greatest event of a key, in order; among copies of one event the earlier landing wins.
EVENT_ORDER = T.StructType(
    [
        T.StructField(S.COMMIT_TS, T.TimestampType()),
        T.StructField(S.CHANGE_SEQ, T.LongType()),
        T.StructField("ordem_chegada", T.LongType()),
        T.StructField(S.OP, T.StringType()),
    ]
)
_OWN_TYPES = {"num_atualizacoes": T.LongType(), S.AGE: T.LongType(), SCORE: T.IntegerType(), S.PHONE: T.StringType(), S.SOURCE_TABLE: T.StringType()}
_TYPES = {f.name: f.dataType for f in S.CUSTOMER_SCHEMA.fields} | _OWN_TYPES
CUSTOMER_SCHEMA = T.StructType([*(T.StructField(c, _TYPES[c]) for c in VIEW_COLUMNS), *EVENT_ORDER.fields])
ROW_COLUMNS = [c for c in VIEW_COLUMNS if c not in (*S.CDC_KEY, "num_atualizacoes")]
# What a group's figures need of a Gold row.
FIGURE_COLUMNS = [S.COMMIT_TS, S.CHANGE_SEQ, S.OP, *GROUP, S.AGE, S.INCOME, SCORE]

SUMS = {
    "num_clientes": T.LongType(),
    "soma_idade": T.LongType(),
    "num_idade": T.LongType(),
    "soma_renda": T.DecimalType(38, 6),
    "num_renda": T.LongType(),
    "num_bons": T.LongType(),
}
FIGURES = ["idade_media", "renda_media", "pct_bons"]
METRICS_SCHEMA = T.StructType(
    [T.StructField(DAY, T.DateType()), *(T.StructField(c, T.StringType()) for c in GROUP)]
    + [T.StructField(c, T.DoubleType()) for c in FIGURES]
    + [T.StructField(c, kind) for c, kind in SUMS.items()]
)


def daily_winners(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Per key and landing day: the greatest event as a Gold row (``row``) and the number of events.

    A grouped aggregation with a map-side step, so a key with very many events is cheap.
    """
    arrival = F.negative(F.unix_micros("first_ingest_ts")).alias("ordem_chegada")
    greatest = F.max(F.struct(S.COMMIT_TS, S.CHANGE_SEQ, arrival, S.OP, *S.IMAGE_COLUMNS)).alias("e")
    daily = events.groupBy(*S.CDC_KEY, utc_date("first_ingest_ts").alias(DAY)).agg(greatest, F.count(F.lit(1)).alias("num_atualizacoes"))
    gold = with_age_and_score(curate_state(daily.select(*S.CDC_KEY, DAY, "num_atualizacoes", "e.*")), as_of)
    return gold.select(*S.CDC_KEY, DAY, "num_atualizacoes", F.struct(*EVENT_ORDER.names, *ROW_COLUMNS).alias("row"))


def newest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row of each key with the greatest ``order``."""
    rest = [c for c in rows.columns if c not in keys]
    first = [*order, *(c for c in rest if c not in order)]
    return rows.groupBy(*keys).agg(F.max(F.struct(*first)).alias("__newest")).select(*keys, *(F.col(f"__newest.{c}").alias(c) for c in rest))


def customer_steps(winners: DataFrame, keys: DataFrame, stored: DataFrame) -> DataFrame:
    """Each of the batch's ``keys`` after each of its days: what groups need of its Gold row ``before`` and ``now``.

    Only the ``last`` day has the whole row (``after``), which is the one to be kept.
    """
    mine = stored.join(keys, S.CDC_KEY, "left_semi")
    before = newest(mine, S.CDC_KEY, [BATCH]).select(
        *S.CDC_KEY, F.lit(None).cast("date").alias(DAY), "num_atualizacoes", F.struct(*EVENT_ORDER.names, *ROW_COLUMNS).alias("row")
    )
    order = Window.partitionBy(*S.CDC_KEY).orderBy(F.asc_nulls_first(DAY))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    after = before.unionByName(winners).select(
        *S.CDC_KEY, DAY, F.sum("num_atualizacoes").over(so_far).alias("num_atualizacoes"), F.max("row").over(so_far).alias("after")
    )
    now = after.withColumn("now", F.struct(*(F.col(f"after.{c}").alias(c) for c in FIGURE_COLUMNS)))
    steps = now.withColumns({"before": F.lag("now").over(order), "last": F.lead(DAY).over(order).isNull()})
    return steps.where(F.col(DAY).isNotNull()).withColumn("after", F.when(F.col("last"), F.col("after")))


def group_changes(steps: DataFrame) -> DataFrame:
    """Per day and group: what its sums gained or lost, for every group that held a customer whose greatest event changed."""
    event = lambda side: F.struct(*(F.col(f"{side}.{c}") for c in (S.COMMIT_TS, S.CHANGE_SEQ)))
    changed = steps.where(F.col("before").isNull() | (event("before") != event("now")))
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")))
    rows = changed.select(DAY, F.explode(sides).alias("side")).select(DAY, "side.sign", "side.row.*").where(F.col(S.OP) != S.OP_DELETE)
    sign, income = F.col("sign"), F.col(S.INCOME).try_cast(INCOME_TYPE)
    gained = {
        "num_clientes": sign,
        "soma_idade": sign * F.col(S.AGE),
        "num_idade": F.when(F.col(S.AGE).isNotNull(), sign),
        "soma_renda": F.when(sign > 0, income).otherwise(-income),
        "num_renda": F.when(income.isNotNull(), sign),
        "num_bons": F.when(F.col(SCORE) == 8, sign),
    }
    return rows.groupBy(DAY, *GROUP).agg(*(F.coalesce(F.sum(gained[c]), F.lit(0)).cast(kind).alias(c) for c, kind in SUMS.items()))


def group_history(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """The figures of each changed group after each day of the batch."""
    before = newest(stored, GROUP, [BATCH, DAY]).select(F.lit(None).cast("date").alias(DAY), *GROUP, *SUMS)
    so_far = Window.partitionBy(*GROUP).orderBy(F.asc_nulls_first(DAY)).rowsBetween(Window.unboundedPreceding, 0)
    sums = before.unionByName(changes).select(DAY, *GROUP, *(F.sum(c).over(so_far).cast(kind).alias(c) for c, kind in SUMS.items()))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part).cast("double") / F.col(whole))
    figures = dict(zip(FIGURES, (share("soma_idade", "num_idade"), share("soma_renda", "num_renda"), share("num_bons", "num_clientes"))))
    return sums.where(F.col(DAY).isNotNull()).withColumns(figures).select(*METRICS_SCHEMA.names)


def update_gold(events: DataFrame, gold_root: str, batch_id: int, as_of: dt.date, finished: int | None = None) -> None:
    """Take ``events``, none of which an earlier batch applied, into both Gold tables.

    ``events`` has each event once, with its row image and ``first_ingest_ts``.  Only
    batches up to the last ``finished`` one (default: the one before ``batch_id``) are
    read, so running a batch again changes nothing.  The metrics are written last and
    tell that the batch is complete.
    """
    spark, new = events.sparkSession, batch_id if finished is None else finished + 1
    known = read_batches(spark, f"{gold_root}/{CUSTOMERS}", CUSTOMER_SCHEMA, before=new)
    keys = events.select(*S.CDC_KEY).distinct()
    steps = stored(customer_steps(daily_winners(events, as_of), keys, known), "gold_steps")
    current = steps.where("last").select(*S.CDC_KEY, "num_atualizacoes", "after.*").select(*CUSTOMER_SCHEMA.names)
    write_batch(current, f"{gold_root}/{CUSTOMERS}", batch_id)
    groups = read_batches(spark, f"{gold_root}/{METRICS}", METRICS_SCHEMA, before=new)
    write_batch(group_history(group_changes(steps), groups), f"{gold_root}/{METRICS}", batch_id)


def start_gold(snapshot: DataFrame, gold_root: str, as_of: dt.date) -> None:
    """Gold of the full load, unless there is any Gold already."""
    if not complete_batches(snapshot.sparkSession, f"{gold_root}/{METRICS}"):
        update_gold(full_load_events(snapshot), gold_root, FULL_LOAD, as_of)


def gold_incremental_job(
    snapshot: DataFrame, landed: DataFrame, gold_root: str, as_of: dt.date | None = None, until: dt.date | None = None
) -> None:
    """Bring Gold up to the landing day ``until`` (default: the last one in ``landed``).

    ``landed`` is the change log as landed; only days after the last finished run are
    read from it.  A run that was interrupted is done again from there.  An event that
    lands more than once counts on its first day.
    """
    spark, day = snapshot.sparkSession, resolve_as_of(as_of)
    start_gold(snapshot, gold_root, day)
    done = complete_batches(spark, f"{gold_root}/{METRICS}")[-1]
    arrived = F.col(S.INGEST_TS)
    new = landed if done == FULL_LOAD else landed.where(arrived >= _midnight_after(done))
    new = new if until is None else new.where(arrived < _midnight_after(_day_number(until)))
    last = new.agg(F.max(utc_date(S.INGEST_TS))).first()[0]
    if last is None:
        return
    batch_id = _day_number(last)
    ledger = EventLedger(spark, f"{gold_root}/{LEDGER}")
    events = first_copies(new).select(*EVENT_COLUMNS, *S.IMAGE_COLUMNS, F.col(S.INGEST_TS).alias("first_ingest_ts"))
    # What a run after `done` recorded was not finished.
    fresh = stored(ledger.unseen(events, done + 1, landed=new), "new_events")
    ledger.record(fresh, batch_id)
    update_gold(fresh, gold_root, batch_id, day, finished=done)


def _day_number(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days


def _midnight_after(day_number: int) -> Column:
    return F.timestamp_seconds(F.lit((day_number + 1) * 86_400))


def current_customers(spark: SparkSession, gold_root: str) -> DataFrame:
    """The Gold customer table after the last batch."""
    rows = newest(read_batches(spark, f"{gold_root}/{CUSTOMERS}", CUSTOMER_SCHEMA), S.CDC_KEY, [BATCH])
    return rows.where(F.col(S.OP) != S.OP_DELETE).select(*VIEW_COLUMNS)


def current_metrics(spark: SparkSession, gold_root: str) -> DataFrame:
    """The Gold metrics after the last batch."""
    rows = newest(read_batches(spark, f"{gold_root}/{METRICS}", METRICS_SCHEMA), GROUP, [BATCH, DAY])
    return rows.where("num_clientes > 0").select(*GROUP, *METRIC_COLUMNS)


def metrics_history(spark: SparkSession, gold_root: str) -> DataFrame:
    """The metrics of every group after each landing day that moved a customer of it."""
    rows = read_batches(spark, f"{gold_root}/{METRICS}", METRICS_SCHEMA).where(F.col(BATCH) > FULL_LOAD)
    return rows.select(DAY, *GROUP, *METRIC_COLUMNS)
