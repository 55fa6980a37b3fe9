"""Probable duplicate customers as connected components of shared attributes.

Two customers are linked when they share a *link value* (a well-formed phone,
or a normalised name together with a birth date).  Instead of emitting every
pair inside a link group -- quadratic in the group size -- each customer is
joined to its link groups (a bipartite membership table) and minimum labels
are propagated customer -> group -> customer until nothing changes.  Each
round is two grouped aggregations with map-side partial steps, so a link value
shared by a very large number of customers never needs one task to hold it,
and the label of a component converges to its smallest customer id.  After
propagating, every node also takes its label's label (pointer jumping), which
halves long chains each round instead of advancing one hop.  Every round's
labels are stored to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate import schema as S
from lakecurate.functions.columns import PHONE_PATTERN, has_shape, name_key
from lakecurate.operators.history import latest_per_key
from lakecurate.sources.parquet import stored


def link_memberships(customers: DataFrame) -> DataFrame:
    """(customer, link value) pairs for groups with at least two customers."""
    phone = customers.where(has_shape(S.PHONE_RAW, PHONE_PATTERN)).select(
        S.KEY, F.concat(F.lit("p|"), F.col(S.PHONE_RAW)).alias("grupo")
    )
    name = customers.where(F.col(S.NAME).isNotNull() & F.col(S.BIRTH).isNotNull()).select(
        S.KEY,
        F.concat(F.lit("n|"), name_key(S.NAME), F.lit("|"), F.col(S.BIRTH).cast("string")).alias("grupo"),
    )
    members = phone.unionByName(name).distinct()
    shared = members.groupBy("grupo").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= 2)
    return members.join(shared.select("grupo"), "grupo", "left_semi")


def connected_components(members: DataFrame, node: str = S.KEY, group: str = "grupo") -> DataFrame:
    """(node, label) with label = the smallest node id of the node's component."""
    members = stored(members.select(node, group), "memberships")
    labels = stored(members.select(node).distinct().withColumn("__label", F.col(node)), "labels")
    while True:
        # Stored before it meets the members again: their rows then stay spread over many tasks, however large a group is.
        group_label = stored(members.join(labels, node).groupBy(group).agg(F.min("__label").alias("__glabel")), "group_labels")
        proposed = members.join(group_label, group).groupBy(node).agg(F.min("__glabel").alias("__new"))
        hooked = labels.join(proposed, node, "left").select(
            node, "__label", F.least("__label", F.coalesce("__new", "__label")).alias("__hooked")
        )
        # Pointer jumping: adopt the current label of the node named by the new label.
        parents = labels.select(F.col(node).alias("__parent"), F.col("__label").alias("__parent_label"))
        updated = stored(
            hooked.join(parents, hooked["__hooked"] == parents["__parent"], "left").select(
                node,
                "__label",
                F.least("__hooked", F.coalesce("__parent_label", "__hooked")).alias("__label_new"),
            ),
            "labels",
        )
        changed = not updated.where(F.col("__label_new") != F.col("__label")).isEmpty()
        labels = updated.select(node, F.col("__label_new").alias("__label"))
        if not changed:
            break
    return labels.withColumnRenamed("__label", "cluster_id")


def duplicate_customer_clusters(customers: DataFrame) -> DataFrame:
    """Customers in clusters of two or more: ``cluster_id`` (smallest id) and ``tamanho``."""
    labels = connected_components(link_memberships(customers))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("tamanho"))
    return labels.join(sizes, "cluster_id").where(F.col("tamanho") >= 2).select(S.KEY, "cluster_id", "tamanho")


def master_ids(registrations: DataFrame) -> DataFrame:
    """The crosswalk of every ``cod_cliente`` to ``cod_mestre``, the smallest id of the same customer."""
    named = registrations.withColumn(S.NAME, F.when(name_key(S.NAME) != "", F.col(S.NAME)))
    labels = connected_components(link_memberships(named))
    return (
        registrations.select(S.KEY).distinct().join(labels, S.KEY, "left")
        .select(S.KEY, F.coalesce("cluster_id", S.KEY).alias("cod_mestre"))
    )


def golden_records(registry: DataFrame, stores: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One master record per customer: its registrations, its stores and its newest row.

    ``crosswalk`` is that of :func:`master_ids` over both tables.  Newest is the greatest
    update date; ties go to the smallest id, then to the central registry.
    """
    rows = registration_rows(registry, stores).join(crosswalk, S.KEY)
    sizes = rows.groupBy("cod_mestre").agg(F.count(F.lit(1)).alias("num_registros"), F.countDistinct("loja").alias("num_lojas"))
    newest = latest_per_key(rows, ["cod_mestre"], [S.UPDATED], tiebreak=[S.KEY, "loja", *[c for c in S.IMAGE_COLUMNS if c != S.UPDATED]])
    return newest.join(sizes, "cod_mestre").select("cod_mestre", "num_registros", "num_lojas", *S.IMAGE_COLUMNS)


def registration_rows(registry: DataFrame, stores: DataFrame) -> DataFrame:
    """The rows of the central registry (``loja`` NULL) and of the stores."""
    central = registry.select(*S.CUSTOMER_COLUMNS, F.lit(None).cast("string").alias("loja"))
    return central.unionByName(stores.select(*S.CUSTOMER_COLUMNS, "loja"))
