"""Store registrations matched to registry customers over mistyped names.

A birth date or a store's own phone can be shared by very many customers, so
comparing everyone who shares one would grow with the square of the data.  The
join therefore also takes a piece of the name.  A name is cut into one piece more
than the edits allowed; those edits leave at least one piece whole, moved by no
more than the edits before it.  Registry names are stored by their pieces, and
each registration looks up the few places where a piece can stand.  No match is
lost, and the edit distance is only computed for names that share a piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecurate import schema as S
from lakecurate.functions.columns import keep_if_shaped, name_key
from lakecurate.sources.parquet import stored

MAX_EDITS = 2


def _linked_names(customers: DataFrame, keys: list[Column]) -> DataFrame:
    """``keys`` with the comparable name and each value that can tie the row to another: birth date and phone."""
    links = F.array_compact(F.array(F.col(S.BIRTH).cast("string"), keep_if_shaped(S.PHONE_RAW)))
    return customers.select(*keys, name_key(S.NAME).alias("nome"), F.explode(links).alias("elo")).where("nome != ''")


def _piece(name: Column, length: Column, number: int, moved: int, edits: int) -> Column:
    """Piece ``number`` of a name of ``length``, read from ``name`` at its place moved by ``moved``; NULL outside it."""
    start = F.floor(length * number / (edits + 1)).cast("int")
    end = F.floor(length * (number + 1) / (edits + 1)).cast("int")
    inside = (length > 0) & (start + moved >= 0) & (end + moved <= F.length(name))
    text = F.substring(name, start + moved + 1, end - start)
    return F.when(inside, F.struct(length.alias("tamanho"), F.lit(number).alias("parte"), text.alias("trecho")))


def _own_pieces(edits: int) -> Column:
    name = F.col("nome")
    return F.array(*[_piece(name, F.length(name), number, 0, edits) for number in range(edits + 1)])


def _possible_pieces(edits: int) -> Column:
    """Every piece that a name within ``edits`` of this one can have left whole here.

    The first whole piece that has as many edits before it as pieces is enough to look for,
    so piece ``i`` is moved by at most ``i``, and by at most ``edits - i`` seen from the end.
    """
    name = F.col("nome")
    return F.array(*[
        _piece(name, F.length(name) - longer, number, moved, edits)
        for longer in range(-edits, edits + 1)
        for number in range(edits + 1)
        for moved in range(-number, number + 1)
        if abs(moved - longer) <= edits - number
    ])


def similar_names(left: DataFrame, right: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of names within ``edits`` of each other under the same ``elo``, each once.

    Both inputs have ``elo`` and ``nome``.  Repeated names count once here, so many
    registrations of one person cost no more than one.
    """
    sought = left.select("elo", "nome").distinct().select(
        "elo", F.col("nome").alias("nome_loja"), F.inline(F.array_compact(_possible_pieces(edits)))
    )
    known = right.select("elo", "nome").distinct().select("elo", "nome", F.inline(F.array_compact(_own_pieces(edits))))
    return (
        sought.join(known, ["elo", "tamanho", "parte", "trecho"])
        .select("elo", "nome_loja", "nome", F.levenshtein("nome_loja", "nome", edits).alias("distancia"))
        .where("distancia >= 0")
        .distinct()
    )


def match_registrations(stores: DataFrame, registry: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Each store registration with every registry customer that it can belong to.

    They share a birth date or a well-formed phone, and their names, without regard to
    case and spacing, differ by at most ``edits`` characters.  A pair that shares both
    is one row.  Rows without a name match nothing.
    """
    registrations = stored(_linked_names(stores, [F.col(S.KEY).alias("cod_loja"), F.col("loja")]), "registrations")
    customers = stored(_linked_names(registry, [F.col("source_table"), F.col(S.KEY)]), "registry_names")
    names = stored(similar_names(registrations, customers, edits), "similar_names")
    return (
        registrations.withColumnRenamed("nome", "nome_loja")
        .join(names, ["elo", "nome_loja"])
        .join(customers, ["elo", "nome"])
        .select("cod_loja", "loja", "source_table", S.KEY, "distancia")
        .distinct()
    )
