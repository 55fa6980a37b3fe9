"""Change-data-capture operators over a log of insert/update/delete events.

Semantics shared by every operator:

* an *event* is identified by ``change_seq``; copies sharing it (re-deliveries
  in a later landing file, rows repeated inside one file) are one event.  They
  agree on the event's identity (op, commit time, key); where a re-delivered
  row image differs, the first-landed copy (earliest ``ingest_ts``, then file
  name) is the event's image;
* a *key* is ``(source_table, cod_cliente)``;
* events of a key are totally ordered by ``(commit_ts, change_seq)``; landing
  time (``ingest_ts``) and landing file never decide order;
* the greatest event of a key wins; a winning ``D`` is a tombstone, so an
  older update that lands late can never revive a deleted key.

Because the order is total and copies resolve to their first landing, "greatest event per key"
gives the same answer for any split of the log into batches, any batch order
and any replay -- the merge is a pure function of the set of events.

Scale notes: the winner per key is ``row_number() == 1`` (partial
``WindowGroupLimit`` before the shuffle, so a hot key sends at most one row
per map task); per-key counts go through partial + final aggregation; the
only per-key window over all events (late arrivals) is split by commit day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecurate import schema as S
from lakecurate.functions.columns import seconds_between, utc_date, utc_instant
from lakecurate.operators.history import latest_per_key, top_n

EVENT_COLUMNS = [S.CHANGE_SEQ, S.OP, S.COMMIT_TS, S.SOURCE_TABLE, S.KEY]


def snapshot_events(snapshot: DataFrame, with_landing: bool = False) -> DataFrame:
    """A full load as events: every row an insert at the load time with ``change_seq`` 0.

    Takes the full load as read (load time in ``snapshot_ts``) or as landed in
    Bronze by the snapshot load (load time already in ``commit_ts``).
    """
    loaded_at = S.SNAPSHOT_TS if S.SNAPSHOT_TS in snapshot.columns else S.COMMIT_TS
    landing = (
        [F.col(loaded_at).alias(S.INGEST_TS), F.lit(None).cast("string").alias(S.LANDING_FILE)]
        if with_landing
        else []
    )
    return snapshot.select(
        F.lit(0).cast("bigint").alias(S.CHANGE_SEQ),
        F.lit(S.OP_INSERT).alias(S.OP),
        F.col(loaded_at).alias(S.COMMIT_TS),
        S.SOURCE_TABLE,
        S.KEY,
        *S.IMAGE_COLUMNS,
        *landing,
    )


LANDING_COLUMNS = [S.INGEST_TS, S.LANDING_FILE]


def log_events(cdc: DataFrame) -> DataFrame:
    """The columns of the log that define an event, its row image and its landing."""
    return cdc.select(*EVENT_COLUMNS, *S.IMAGE_COLUMNS, *LANDING_COLUMNS)


def dedupe_events(cdc: DataFrame, with_image: bool = True) -> DataFrame:
    """One row per ``change_seq`` with its first landing and number of deliveries.

    Copies agree on the event columns, so grouping on them is grouping on
    ``change_seq``.  Without the image the buffers are fixed-width (a minimum
    and a count) and Spark runs a hash aggregate with a map-side partial step;
    with it, the image of the first-landed copy is kept by a minimum over
    (ingest_ts, file, image).
    """
    deliveries = F.count(F.lit(1)).alias("num_entregas")
    if not with_image:
        return cdc.groupBy(*EVENT_COLUMNS).agg(F.min(S.INGEST_TS).alias("first_ingest_ts"), deliveries)
    first = F.min(F.struct(*LANDING_COLUMNS, *S.IMAGE_COLUMNS)).alias("__first")
    grouped = cdc.groupBy(*EVENT_COLUMNS).agg(first, deliveries)
    return grouped.select(
        *EVENT_COLUMNS,
        *[F.col(f"__first.{c}").alias(c) for c in S.IMAGE_COLUMNS],
        F.col(f"__first.{S.INGEST_TS}").alias("first_ingest_ts"),
        "num_entregas",
    )


def greatest_event_per_key(events: DataFrame, keys: Sequence[str] = tuple(S.CDC_KEY)) -> DataFrame:
    """The greatest event of every key by ``(commit_ts, change_seq)``, deletes included.

    Among copies of the winning event the first-landed one is kept.
    """
    landing = [c for c in LANDING_COLUMNS if c in events.columns]
    return latest_per_key(events, keys, [S.COMMIT_TS, S.CHANGE_SEQ], tiebreak=landing)


def consolidate(cdc: DataFrame) -> DataFrame:
    """The last event of every key with its op (a ``D`` stays as a tombstone)."""
    last = greatest_event_per_key(log_events(cdc))
    return last.select(*S.CDC_KEY, S.OP, S.COMMIT_TS, S.CHANGE_SEQ, *S.IMAGE_COLUMNS)


def live_rows(winners: DataFrame) -> DataFrame:
    """Drop tombstoned keys and shape the current rows."""
    return winners.where(F.col(S.OP) != S.OP_DELETE).select(
        *S.CDC_KEY, *S.IMAGE_COLUMNS, F.col(S.COMMIT_TS).alias("last_commit_ts")
    )


def live_state(cdc: DataFrame) -> DataFrame:
    """Current rows from the events alone: last event per key, deleted keys removed."""
    return live_rows(greatest_event_per_key(log_events(cdc)))


def merge_events(snapshot: DataFrame | None, cdc: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """All events of a full load followed by its change log, up to ``at`` if given."""
    events = log_events(cdc)
    if snapshot is not None:
        events = snapshot_events(snapshot, with_landing=True).unionByName(events)
    if at is not None:
        events = events.where(F.col(S.COMMIT_TS) <= utc_instant(at))
    return events


def merge(snapshot: DataFrame, cdc: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Apply the log's inserts, updates and deletes to a full-load snapshot.

    Snapshot keys with no event keep their snapshot row; with ``at`` the
    source is rebuilt as it stood at that instant (events committed later are
    ignored, whenever they landed).
    """
    return live_rows(greatest_event_per_key(merge_events(snapshot, cdc, at)))


def apply_changes(state_events: DataFrame, changes: DataFrame) -> DataFrame:
    """Fold new change events into a stored state of winning events (tombstones kept).

    ``state_events`` holds one winning event per key (``op``, ``commit_ts``,
    ``change_seq``, key and image); the result has the same shape.  Applying
    the same changes twice, or in any split, gives the same state.
    """
    cols = EVENT_COLUMNS + S.IMAGE_COLUMNS + LANDING_COLUMNS
    return greatest_event_per_key(state_events.select(*cols).unionByName(changes.select(*cols)))


def deleted_keys(cdc: DataFrame) -> DataFrame:
    """Keys whose greatest event is a delete, when it happened and how many events they have."""
    per_key = dedupe_events(cdc, with_image=False).groupBy(*S.CDC_KEY).agg(
        F.count(F.lit(1)).alias("num_eventos"),
        F.max(F.struct(S.COMMIT_TS, S.CHANGE_SEQ, S.OP)).alias("__last"),
    )
    return per_key.where(F.col("__last.op") == S.OP_DELETE).select(
        *S.CDC_KEY, F.col("__last.commit_ts").alias("deleted_at"), "num_eventos"
    )


def resurrected_keys(cdc: DataFrame) -> DataFrame:
    """Keys with an insert after some delete: deletes, and the op of their last event."""
    order = F.struct(S.COMMIT_TS, S.CHANGE_SEQ)
    op = F.col(S.OP)
    per_key = dedupe_events(cdc, with_image=False).groupBy(*S.CDC_KEY).agg(
        F.count_if(op == S.OP_DELETE).alias("num_delecoes"),
        F.min(F.when(op == S.OP_DELETE, order)).alias("__first_delete"),
        F.max(F.when(op == S.OP_INSERT, order)).alias("__last_insert"),
        F.max(F.struct(S.COMMIT_TS, S.CHANGE_SEQ, S.OP)).alias("__last"),
    )
    return per_key.where(F.col("__last_insert") > F.col("__first_delete")).select(
        *S.CDC_KEY, "num_delecoes", F.col("__last.op").alias("last_op")
    )


def events_per_key(cdc: DataFrame) -> DataFrame:
    """Distinct events per key (re-deliveries count once)."""
    return dedupe_events(cdc, with_image=False).groupBy(*S.CDC_KEY).agg(F.count(F.lit(1)).alias("num_eventos"))


def most_changed(cdc: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most distinct events, numbered by ``posicao``."""
    return top_n(events_per_key(cdc), n, "num_eventos", S.CDC_KEY)


def daily_stats(cdc: DataFrame) -> DataFrame:
    """Per UTC commit day, table and op: events, distinct keys and deliveries."""
    events = dedupe_events(cdc, with_image=False)
    return events.groupBy(utc_date(S.COMMIT_TS).alias("dia"), S.SOURCE_TABLE, S.OP).agg(
        F.count(F.lit(1)).alias("num_eventos"),
        F.countDistinct(S.KEY).alias("num_chaves"),
        F.sum("num_entregas").cast("bigint").alias("num_entregas"),
    )


def lag_stats(cdc: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Capture latency per table: first landing minus commit time, in seconds."""
    events = dedupe_events(cdc, with_image=False).withColumn(
        "__lag", seconds_between(S.COMMIT_TS, "first_ingest_ts")
    )
    return events.groupBy(S.SOURCE_TABLE).agg(
        F.count(F.lit(1)).alias("num_eventos"),
        F.avg("__lag").alias("atraso_medio_s"),
        F.max("__lag").alias("atraso_max_s"),
        F.count_if(F.col("__lag") > late_after_s).alias("num_atrasados_1h"),
        F.count_if(F.col("num_entregas") > 1).alias("num_reentregas"),
    )


def late_arrivals(cdc: DataFrame) -> DataFrame:
    """Events that landed after a later event of the same key had already landed.

    E is late when some F of the same key is greater in (commit_ts, change_seq)
    and landed strictly before E.  That needs, per event, the earliest landing
    among all greater events of its key -- a suffix minimum.  It is computed in
    two bounded pieces so that no key ever has to sit in one task: within the
    event's (key, commit minute) group, and across the key's later minutes from a
    (key, minute) table whose size per key is bounded by the calendar.
    """
    keys = list(S.CDC_KEY)
    # The explicit filter (always true: commit times are never NULL) keeps both
    # join sides' plans identical below the shuffle, so Spark reuses one exchange.
    events = (
        dedupe_events(cdc, with_image=False)
        .withColumn("__minute", F.date_trunc("minute", S.COMMIT_TS))
        .where(F.col("__minute").isNotNull())
    )
    # Both windows run from the newest event back, so each row adds one landing to a running minimum.
    newer = (Window.unboundedPreceding, -1)
    later_in_minute = Window.partitionBy(*keys, "__minute").orderBy(F.desc(S.COMMIT_TS), F.desc(S.CHANGE_SEQ)).rowsBetween(*newer)
    events = events.withColumn("__later_same_minute", F.min("first_ingest_ts").over(later_in_minute))
    later_minutes = Window.partitionBy(*keys).orderBy(F.desc("__minute")).rowsBetween(*newer)
    per_minute = (
        events.groupBy(*keys, "__minute")
        .agg(F.min("first_ingest_ts").alias("__minute_first"))
        .withColumn("__later_minutes", F.min("__minute_first").over(later_minutes))
        .drop("__minute_first")
    )
    joined = events.join(per_minute, keys + ["__minute"], "inner")
    earliest_later = F.least("__later_same_minute", "__later_minutes")
    late = joined.where(earliest_later < F.col("first_ingest_ts"))
    lag_s = F.floor(seconds_between(S.COMMIT_TS, "first_ingest_ts")).cast("bigint")
    return late.select(
        S.CHANGE_SEQ, S.OP, S.SOURCE_TABLE, S.KEY, S.COMMIT_TS, "first_ingest_ts", lag_s.alias("atraso_s")
    )


def replay_free(cdc: DataFrame) -> DataFrame:
    """Each event once with its first landing and delivery count, in published column order."""
    return dedupe_events(cdc).select(
        S.CHANGE_SEQ, S.OP, S.COMMIT_TS, S.SOURCE_TABLE, S.KEY, *S.IMAGE_COLUMNS, "first_ingest_ts", "num_entregas"
    )


ABSENT, LIVE, DELETED = "ausente", "vivo", "removido"


def with_previous(events: DataFrame, value: str, name: str) -> DataFrame:
    """Adds column ``name``: the ``value`` of the key's previous event, NULL if there is none.

    ``value`` must never be NULL.  The previous event is found in two bounded
    pieces, as for late arrivals: within the event's (key, commit minute)
    group, else the last event of the key's latest earlier minute, taken from
    a (key, minute) table.
    """
    keys = list(S.CDC_KEY)
    # Always true (commit times are never NULL); keeps both join sides' plans
    # identical below the shuffle so Spark reuses one exchange.
    events = events.withColumn("__minute", F.date_trunc("minute", S.COMMIT_TS)).where(F.col("__minute").isNotNull())
    in_minute = Window.partitionBy(*keys, "__minute").orderBy(S.COMMIT_TS, S.CHANGE_SEQ)
    events = events.withColumn("__prev_same_minute", F.lag(value).over(in_minute))
    earlier_minutes = Window.partitionBy(*keys).orderBy("__minute")
    last = F.struct(S.COMMIT_TS, S.CHANGE_SEQ, F.col(value).alias("value"))
    per_minute = (
        events.groupBy(*keys, "__minute")
        .agg(F.max(last).alias("__last"))
        .withColumn("__prev_minute", F.lag("__last.value").over(earlier_minutes))
        .drop("__last")
    )
    joined = events.join(per_minute, keys + ["__minute"], "inner")
    return joined.withColumn(name, F.coalesce("__prev_same_minute", "__prev_minute")).drop(
        "__minute", "__prev_same_minute", "__prev_minute"
    )


def prior_states(snapshot: DataFrame | None, cdc: DataFrame) -> DataFrame:
    """Every log event with the state of its key just before it: absent, live or deleted.

    The state before an event is set by the key's previous event in
    (commit_ts, change_seq) order, the full load counting as inserts.
    """
    events = dedupe_events(cdc, with_image=False).select(*EVENT_COLUMNS)
    if snapshot is not None:
        events = snapshot_events(snapshot).select(*EVENT_COLUMNS).unionByName(events)
    prev = F.col("__prev")
    state = F.when(prev.isNull(), ABSENT).when(prev == S.OP_DELETE, DELETED).otherwise(LIVE)
    told = with_previous(events, S.OP, "__prev").where(F.col(S.CHANGE_SEQ) > 0)
    return told.select(*EVENT_COLUMNS, state.alias("estado_anterior"))


def transition_counts(snapshot: DataFrame | None, cdc: DataFrame) -> DataFrame:
    """Events per source table, op and prior key state.

    Healthy capture has inserts on absent or deleted keys and updates and
    deletes on live keys; any other cell points at lost or duplicated
    changes upstream.
    """
    transitions = prior_states(snapshot, cdc)
    consistent = (
        (F.col(S.OP) == S.OP_INSERT) & F.col("estado_anterior").isin(ABSENT, DELETED)
    ) | ((F.col(S.OP) != S.OP_INSERT) & (F.col("estado_anterior") == LIVE))
    counts = transitions.groupBy(S.SOURCE_TABLE, S.OP, "estado_anterior").agg(F.count(F.lit(1)).alias("num_eventos"))
    return counts.withColumn("consistente", consistent)


def audit_trail(snapshot: DataFrame, cdc: DataFrame) -> DataFrame:
    """One row per log event and image column that the event changed, with both values.

    An event is compared with its key's previous one, the full load counting as
    inserts, and with NULLs where there is none.  Only event numbers go through
    the search for the previous event; its row image is then joined by number,
    so the images of a key with very many events spread over all tasks.
    Income is given as a number (``renda_*``), every other column as text.
    """
    images = dedupe_events(cdc).select(*EVENT_COLUMNS, *S.IMAGE_COLUMNS)
    events = snapshot_events(snapshot).unionByName(images)
    order = dedupe_events(cdc, with_image=False).select(*EVENT_COLUMNS)
    order = snapshot_events(snapshot).select(*EVENT_COLUMNS).unionByName(order)
    numbered = with_previous(order, S.CHANGE_SEQ, "__prev").where(F.col(S.CHANGE_SEQ) > 0)
    before = events.select(
        *S.CDC_KEY, F.col(S.CHANGE_SEQ).alias("__prev"), F.struct(*S.IMAGE_COLUMNS).alias("__before")
    )
    pairs = (
        images.join(numbered.select(S.CHANGE_SEQ, "__prev"), S.CHANGE_SEQ)
        .join(before, [*S.CDC_KEY, "__prev"], "left")
    )

    def change(column: str) -> Column:
        old, new = F.col(f"__before.{column}"), F.col(column)
        is_income = column == S.INCOME
        text = lambda c: F.lit(None).cast("string") if is_income else c.cast("string")
        number = lambda c: c if is_income else F.lit(None).cast("double")
        return F.when(
            ~old.eqNullSafe(new),
            F.struct(
                F.lit(column).alias("coluna"),
                text(old).alias("valor_antes"),
                text(new).alias("valor_depois"),
                number(old).alias("renda_antes"),
                number(new).alias("renda_depois"),
            ),
        )

    changes = F.array_compact(F.array(*[change(c) for c in S.IMAGE_COLUMNS]))
    return pairs.select(S.CHANGE_SEQ, S.OP, S.COMMIT_TS, *S.CDC_KEY, F.explode(changes).alias("__change")).select(
        S.CHANGE_SEQ, S.OP, S.COMMIT_TS, *S.CDC_KEY, "__change.*"
    )


def monthly_movement(snapshot: DataFrame, cdc: DataFrame) -> DataFrame:
    """Live keys per source table and UTC month: at the start, gained, lost and at the end.

    Every month from the full load to the last commit has a row.  The first
    month starts with the keys of the full load.  Events are reduced to the last
    one per key and month before any key is looked at as a whole.
    """
    columns = [*S.CDC_KEY, S.COMMIT_TS, S.CHANGE_SEQ, S.OP]
    events = snapshot_events(snapshot).select(*columns).unionByName(cdc.select(*columns))
    month = lambda ts: F.trunc(utc_date(ts), "month")
    first = F.lit(snapshot.agg(F.min(month(S.SNAPSHOT_TS))).first()[0]).cast("date")
    last = F.lit(events.agg(F.max(month(S.COMMIT_TS))).first()[0]).cast("date")
    opening = F.add_months(first, -1)

    per_month = events.groupBy(*S.CDC_KEY, F.greatest(month(S.COMMIT_TS), first).alias("mes")).agg(
        (F.max(F.struct(S.COMMIT_TS, S.CHANGE_SEQ, S.OP))[S.OP] != S.OP_DELETE).alias("vivo")
    )
    loaded = snapshot.select(*S.CDC_KEY).distinct().select(*S.CDC_KEY, opening.alias("mes"), F.lit(True).alias("vivo"))
    by_key = Window.partitionBy(*S.CDC_KEY).orderBy("mes")
    was_live = F.coalesce(F.lag("vivo").over(by_key), F.lit(False))
    moves = loaded.unionByName(per_month).withColumn("antes", was_live)
    counted = moves.groupBy(S.SOURCE_TABLE, "mes").agg(
        F.count_if(F.col("vivo") & ~F.col("antes")).alias("entradas"),
        F.count_if(~F.col("vivo") & F.col("antes")).alias("saidas"),
    )
    months = events.select(S.SOURCE_TABLE).distinct().withColumn("mes", F.explode(F.sequence(opening, last, F.expr("INTERVAL 1 MONTH"))))
    # A few rows per source table from here on: one per month.
    so_far = Window.partitionBy(S.SOURCE_TABLE).orderBy("mes")
    full = months.join(counted, [S.SOURCE_TABLE, "mes"], "left").na.fill(0, ["entradas", "saidas"])
    full = full.withColumn("ativos_fim", F.sum(F.col("entradas") - F.col("saidas")).over(so_far))
    return full.where(F.col("mes") >= first).select(
        S.SOURCE_TABLE,
        "mes",
        (F.col("ativos_fim") - F.col("entradas") + F.col("saidas")).alias("ativos_inicio"),
        "entradas",
        "saidas",
        "ativos_fim",
    )


def deleted_customers(snapshot: DataFrame, cdc: DataFrame) -> DataFrame:
    """Customers (``cod_cliente``) whose last event is a delete in every source table that knows them."""
    columns = [*S.CDC_KEY, S.COMMIT_TS, S.CHANGE_SEQ, S.OP]
    events = snapshot_events(snapshot).select(*columns).unionByName(cdc.select(*columns))
    last = events.groupBy(*S.CDC_KEY).agg(F.max(F.struct(S.COMMIT_TS, S.CHANGE_SEQ, S.OP))[S.OP].alias("last_op"))
    return last.groupBy(S.KEY).agg(F.bool_and(F.col("last_op") == S.OP_DELETE).alias("gone")).where("gone").select(S.KEY)


def reconcile(silver: DataFrame, snapshot: DataFrame, cdc: DataFrame) -> DataFrame:
    """Customers on which stored Silver and the source disagree, with the newest update date of each side.

    ``situacao``: ``ausente`` (live in the source, not in Silver), ``sobra`` (in
    Silver, not live in the source), ``atrasado`` (Silver is older) or
    ``adiantado`` (Silver is newer).  A missing date is older than any other.
    """
    newest = lambda rows, name: rows.groupBy(S.KEY).agg(F.max(S.UPDATED).alias(name), F.lit(True).alias(f"{name}__in"))
    both = newest(silver, "dt_silver").join(newest(merge(snapshot, cdc), "dt_origem"), S.KEY, "full")
    held, source = F.col("dt_silver"), F.col("dt_origem")
    newer = lambda a, b: a.isNotNull() & (b.isNull() | (a > b))
    state = (
        F.when(F.col("dt_silver__in").isNull(), "ausente")
        .when(F.col("dt_origem__in").isNull(), "sobra")
        .when(newer(source, held), "atrasado")
        .when(newer(held, source), "adiantado")
    )
    return both.withColumn("situacao", state).where("situacao IS NOT NULL").select(S.KEY, "situacao", held, source)
