"""Queries over the raw version history (``cadastro_versions``).

Each function takes the session and the folder holding the input tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakecurate import schema as S
from lakecurate.operators import cleanse, history, quality
from lakecurate.plans.jobs import silver
from lakecurate.plans.tables import REFERENCE_DATE, snapshot, versions

# Reference instant for the point-in-time registry.
STATE_DATE = dt.date(2020, 1, 1)


def uppercase_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with names upper-cased in place (no trimming)."""
    return cleanse.uppercase_columns(versions(spark, tables_dir))


def rename_phone_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with the phone under its curated name, same position."""
    return cleanse.rename_columns(versions(spark, tables_dir))


def stamp_processing_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows stamped with the run date as yyyyMMdd."""
    return cleanse.stamp_processing_date(versions(spark, tables_dir), REFERENCE_DATE)


def null_invalid_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with phones kept only in the standard shape, otherwise NULL."""
    return cleanse.null_unless_matches(versions(spark, tables_dir), S.PHONE_RAW)


def filter_birth_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows that carry a birth date."""
    return cleanse.filter_not_null(versions(spark, tables_dir), S.BIRTH)


def age_in_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with their age in 365.25-day years at the reference date."""
    return cleanse.add_age(versions(spark, tables_dir), REFERENCE_DATE)


def bronze_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze of the history: upper-cased name, curated phone column, run-date stamp."""
    return cleanse.bronze(versions(spark, tables_dir), REFERENCE_DATE)


def silver_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of the history: newest version per customer, then phone validation."""
    return silver(cleanse.bronze(versions(spark, tables_dir), REFERENCE_DATE))


def latest_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of every customer."""
    return history.latest_per_key(versions(spark, tables_dir))


def count_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored versions per customer."""
    return history.count_versions(versions(spark, tables_dir))


def top_n_most_updated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five customers with the most stored versions."""
    return history.top_n_most_updated(versions(spark, tables_dir), 5)


def average_current_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean age over each customer's current row."""
    return history.average_current_age(versions(spark, tables_dir), REFERENCE_DATE)


def version_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per number of stored versions."""
    return history.version_count_distribution(versions(spark, tables_dir))


def monthly_update_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions written and customers touched per update month."""
    return history.monthly_update_activity(versions(spark, tables_dir))


def scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every distinct dated version (SCD type 2)."""
    return history.scd2_history(versions(spark, tables_dir))


def customer_state_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's version in force at the state date."""
    return history.state_as_of(versions(spark, tables_dir), STATE_DATE)


def distinct_values_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct phones, addresses, incomes and names per customer."""
    return history.distinct_values_per_customer(versions(spark, tables_dir))


def exact_duplicate_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows stored more than once, with their occurrences."""
    return history.exact_duplicate_versions(versions(spark, tables_dir))


def customers_tied_on_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose newest date holds several distinct rows."""
    return history.customers_tied_on_latest(versions(spark, tables_dir))


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw country spellings with their normalised key and counts."""
    return history.country_name_variants(versions(spark, tables_dir))


def income_by_person_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income statistics of the full load per raw person type."""
    return history.income_by_person_type(snapshot(spark, tables_dir))


# Single quality rules and the row verdict on the raw history -------------------


def _rule(name: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        rules = {r.name: r for r in quality.customer_rules(REFERENCE_DATE, phone=S.PHONE_RAW)}
        return quality.with_single_rule(versions(spark, tables_dir), rules[name])

    run.__name__ = name
    run.__doc__ = f"Every history row plus the ``{name}`` rule flag."
    return run


dq_name_present = _rule("is_nome_preenchido")
dq_address_present = _rule("is_endereco_minimo")
dq_contact_present = _rule("has_contato")
dq_phone_valid = _rule("is_telefone_valido")
dq_birth_date_valid = _rule("is_dt_nascimento_valida")
dq_person_type_valid = _rule("is_tp_pessoa_valido")
dq_conditional_required = _rule("is_consistente")
dq_update_date_current = _rule("is_atual")


def dq_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with the eight-rule quality score."""
    df = versions(spark, tables_dir)
    rules = quality.customer_rules(REFERENCE_DATE, phone=S.PHONE_RAW)
    report = quality.add_flags(df, rules).withColumn(quality.SCORE, quality.score_of([r.name for r in rules]))
    return report.select(*df.columns, quality.SCORE)


def dq_good_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with the three-valued quality verdict."""
    df = versions(spark, tables_dir)
    rules = quality.customer_rules(REFERENCE_DATE, phone=S.PHONE_RAW)
    report = quality.add_flags(df, rules).withColumn(quality.VERDICT, quality.verdict_of([r.name for r in rules]))
    return report.select(*df.columns, quality.VERDICT)


def dq_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality summary of the raw history, where the phone-shape rule can fail."""
    rules = quality.customer_rules(REFERENCE_DATE, phone=S.PHONE_RAW)
    return quality.quality_summary(quality.quality_report(versions(spark, tables_dir), rules))


def customer_contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every phone a customer can be reached under, with the versions that give it."""
    return history.contact_list(versions(spark, tables_dir))
