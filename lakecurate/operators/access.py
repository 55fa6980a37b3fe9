"""Per-role views: table, column and row restrictions from a policy.

A policy is two small tables: ``perfil_colunas`` (role, table, column) lists
the columns a role may read in a table, and ``perfil_paises`` (role, country)
the countries whose rows it may see (``*`` for every country).  Everything not
listed is denied.  The view filters rows first and drops columns after, so a
restricted column can still restrict rows.  This shapes data for consumers; it
is not a security boundary.

Only the grants on a table's own columns are read to the driver, to make the
projection.  Countries stay in their table and restrict rows by a semi join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate import schema as S

ALL_COUNTRIES = "*"


def granted_columns(policy_columns: DataFrame, table: str, columns: list[str]) -> dict[str, list[str]]:
    """Role -> those of ``columns`` it may read in ``table``, in their order; roles without any are left out."""
    listed = policy_columns.where((F.col("tabela") == table) & F.col("coluna").isin(*columns))
    grants = {(r[0], r[1]) for r in listed.select("perfil", "coluna").distinct().collect()}
    return {role: [c for c in columns if (role, c) in grants] for role in sorted({role for role, _ in grants})}


def _sees_everything(policy_rows: DataFrame, role: str) -> bool:
    return not policy_rows.where((F.col("perfil") == role) & (F.col(S.COUNTRY) == ALL_COUNTRIES)).isEmpty()


def role_view(
    df: DataFrame,
    table: str,
    policy_columns: DataFrame,
    policy_rows: DataFrame,
    role: str,
    country: str = S.COUNTRY,
) -> DataFrame:
    """``role``'s view of ``table``: its rows, then only its columns (deny by default).

    A row is seen if its ``country`` equals one of the role's countries exactly,
    or the role has ``*``; NULL never matches a country.  A table without the
    country column (e.g. fully aggregated) is shown only to roles with ``*``.
    """
    columns = granted_columns(policy_columns, table, df.columns).get(role, [])
    if not columns:
        return df.where(F.lit(False)).select()
    if not _sees_everything(policy_rows, role):
        if country in df.columns:
            scope = policy_rows.where(F.col("perfil") == role).select(F.col(S.COUNTRY).alias("__country"))
            df = df.join(scope, df[country] == F.col("__country"), "left_semi")
        else:
            df = df.where(F.lit(False))
    return df.select(*columns)


def _name(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def publish_view(
    spark: SparkSession, view: str, path: str, columns: list[str], policy_rows_path: str, role: str, country: str = S.COUNTRY
) -> None:
    """Create or replace a catalog view of the table stored at ``path``; nothing is copied.

    The role's countries, ``*`` included, are looked up when the view is read, so a
    scope that is given or withdrawn takes effect at once.
    """
    told = role.replace("\\", "\\\\").replace("'", "\\'")
    scope = f"SELECT {_name(S.COUNTRY)} FROM parquet.{_name(policy_rows_path)} WHERE perfil = '{told}'"
    seen = f"EXISTS ({scope} AND {_name(S.COUNTRY)} = '{ALL_COUNTRIES}')"
    if country in spark.read.parquet(path).columns:
        seen += f" OR {_name(country)} IN ({scope})"
    shown = ", ".join(_name(c) for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {_name(view)} AS SELECT {shown} FROM parquet.{_name(path)} WHERE {seen}")


def access_review(tables: dict[str, DataFrame], policy_columns: DataFrame, policy_rows: DataFrame) -> DataFrame:
    """Customers that each role sees with a value, per table and granted column, beside all customers.

    Grants on other tables or on columns that a table lacks give no row.  Every table
    is first reduced to one row per customer and country, which is then matched with
    the scopes under its own country and under ``*``.
    """
    grants = policy_columns.select("perfil", "tabela", "coluna").distinct()
    scopes = policy_rows.select("perfil", F.col(S.COUNTRY).alias("__scope")).distinct()
    reviews = []
    for table, df in tables.items():
        filled = [F.max(F.col(c).isNotNull()).alias(f"has_{c}") for c in df.columns]
        customers = df.groupBy(F.col(S.KEY).alias("__key"), F.col(S.COUNTRY).alias("__country")).agg(*filled)
        scope = F.explode(F.array_distinct(F.array("__country", F.lit(ALL_COUNTRIES)))).alias("__scope")
        seen = customers.select("*", scope).join(scopes, "__scope").groupBy("perfil", "__key")
        seen = seen.agg(*[F.max(f"has_{c}").alias(c) for c in df.columns]).where(F.col("__key").isNotNull())
        per_role = seen.groupBy("perfil").agg(*[F.count_if(F.col(c)).alias(c) for c in df.columns])
        counted = per_role.unpivot("perfil", df.columns, "coluna", "num_clientes")
        total = df.agg(F.countDistinct(S.KEY).alias("total_clientes"))
        reviews.append(
            grants.where((F.col("tabela") == table) & F.col("coluna").isin(*df.columns))
            .join(counted, ["perfil", "coluna"], "left")
            .join(total.withColumn("tabela", F.lit(table)), "tabela")
            .select("perfil", "tabela", "coluna", F.coalesce("num_clientes", F.lit(0).cast("bigint")).alias("num_clientes"), "total_clientes")
        )
    return reduce(DataFrame.unionByName, reviews)
