"""Declarative data-quality rules, the row report and its summaries.

A rule is a name (the flag column it adds), a dimension and a boolean
predicate whose NULL policy is explicit: a missing value either passes,
fails, or propagates NULL.  Rules are plain column expressions, so the whole
report is one projection inside whole-stage code generation and every
summary is a single aggregation pass over it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecurate import schema as S
from lakecurate.functions.columns import PHONE_PATTERN, date_lit, has_shape

COMPLETENESS = "completude"
VALIDITY = "validade"
CONSISTENCY = "consistencia"
TIMELINESS = "atualidade"

SCORE = "quality_score"
VERDICT = "is_good_record"


@dataclass(frozen=True)
class Rule:
    """One quality rule: ``name`` is the flag column, ``check`` its predicate."""

    name: str
    dimension: str
    check: Column


# Rule constructors -----------------------------------------------------------


def present(name: str, dimension: str, *columns: str) -> Rule:
    """All ``columns`` are not NULL.  Never NULL; an empty string is present."""
    return Rule(name, dimension, reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def matches(name: str, dimension: str, column: str, pattern: str, missing_passes: bool = True) -> Rule:
    """A present value matches ``pattern`` wholly; a missing one passes (or fails)."""
    return Rule(name, dimension, F.coalesce(has_shape(column, pattern), F.lit(missing_passes)))


def not_after(name: str, dimension: str, column: str, day: dt.date, missing_passes: bool) -> Rule:
    """The date is on or before ``day``; a missing date passes or fails as asked."""
    return Rule(name, dimension, F.coalesce(F.col(column) <= date_lit(day), F.lit(missing_passes)))


def one_of(name: str, dimension: str, column: str, allowed: Sequence[str]) -> Rule:
    """The value is exactly one of ``allowed`` (case-sensitive); NULL propagates."""
    return Rule(name, dimension, F.col(column).isin(*allowed))


def required_when(name: str, dimension: str, column: str, value: str, required: str) -> Rule:
    """``required`` must be present when ``column`` equals ``value``; any other
    value of ``column``, NULL included, passes.  Never NULL."""
    return Rule(name, dimension, ~F.col(column).eqNullSafe(F.lit(value)) | F.col(required).isNotNull())


def customer_rules(as_of: dt.date, phone: str = S.PHONE) -> list[Rule]:
    """The eight registry rules, in report order."""
    return [
        present("is_nome_preenchido", COMPLETENESS, S.NAME),
        present("is_endereco_minimo", COMPLETENESS, S.CITY, S.STREET),
        present("has_contato", COMPLETENESS, phone),
        matches("is_telefone_valido", VALIDITY, phone, PHONE_PATTERN),
        not_after("is_dt_nascimento_valida", VALIDITY, S.BIRTH, as_of, missing_passes=True),
        one_of("is_tp_pessoa_valido", VALIDITY, S.PERSON_TYPE, ["PF", "PJ"]),
        required_when("is_consistente", CONSISTENCY, S.PERSON_TYPE, "PF", S.BIRTH),
        not_after("is_atual", TIMELINESS, S.UPDATED, as_of, missing_passes=False),
    ]


# Row report ------------------------------------------------------------------


def score_of(flags: Sequence[str]) -> Column:
    """Unweighted count of true flags; NULL when any flag is NULL."""
    return reduce(lambda a, b: a + b, [F.col(f).cast("int") for f in flags]).cast("int")


def verdict_of(flags: Sequence[str]) -> Column:
    """Three-valued AND: false if any flag is false, else NULL if any is NULL."""
    return reduce(lambda a, b: a & b, [F.col(f) for f in flags])


def add_flags(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return df.withColumns({r.name: r.check for r in rules})


def quality_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Input columns, then one flag per rule, the score and the verdict."""
    flags = [r.name for r in rules]
    return add_flags(df, rules).withColumns({SCORE: score_of(flags), VERDICT: verdict_of(flags)})


def with_single_rule(df: DataFrame, rule: Rule) -> DataFrame:
    """Input columns plus one rule's flag."""
    return df.withColumn(rule.name, rule.check)


# Summaries -------------------------------------------------------------------


def _measures(phone_flag: str, address_flag: str, contact_flag: str) -> list[Column]:
    verdict = F.col(VERDICT)
    return [
        F.count(F.lit(1)).alias("total_registros"),
        # Sums, not count_if: over no rows, or only undecided verdicts, they stay NULL.
        F.sum(verdict.cast("int")).cast("bigint").alias("registros_validos"),
        F.sum(F.when(verdict, 0).otherwise(1)).cast("bigint").alias("registros_invalidos"),
        F.avg(SCORE).cast("double").alias("avg_quality_score"),
        F.avg(F.col(phone_flag).cast("int")).alias("pct_telefone_valido"),
        F.avg(F.col(address_flag).cast("int")).alias("pct_endereco_completo"),
        F.avg(F.col(contact_flag).cast("int")).alias("pct_com_contato"),
    ]


def quality_summary(
    report: DataFrame,
    evaluated_at: Column | None = None,
    phone_flag: str = "is_telefone_valido",
    address_flag: str = "is_endereco_minimo",
    contact_flag: str = "has_contato",
) -> DataFrame:
    """One row of dataset-level measures, one partial + final aggregation.

    An undecided (NULL) verdict counts as invalid and its NULL score is left
    out of the mean.  ``dt_referencia`` is the evaluation time.
    """
    stamp = evaluated_at if evaluated_at is not None else F.current_timestamp()
    return report.agg(*_measures(phone_flag, address_flag, contact_flag), stamp.alias("dt_referencia"))


def quality_summary_by(report: DataFrame, by: Sequence[str]) -> DataFrame:
    """The summary measures per group (e.g. per run date)."""
    return report.groupBy(*by).agg(*_measures("is_telefone_valido", "is_endereco_minimo", "has_contato"))


def rule_failures(report: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """One row per rule (and group of ``by``): its dimension, rows failing it and
    rows it leaves undecided.

    All counts come from one aggregation pass; the row per rule is produced by
    exploding the aggregated row of each group.
    """
    measures = [
        *[F.count_if(~F.col(r.name)).alias(f"f{i}") for i, r in enumerate(rules)],
        *[F.count_if(F.col(r.name).isNull()).alias(f"n{i}") for i, r in enumerate(rules)],
    ]
    counts = report.groupBy(*by).agg(*measures) if by else report.agg(*measures)
    rows = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("regra"),
                F.lit(r.dimension).alias("dimensao"),
                F.col(f"f{i}").alias("num_falhas"),
                F.col(f"n{i}").alias("num_nulos"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(*by, F.inline(rows))


def quarantine_columns(rules: Sequence[Rule]) -> dict[str, Column]:
    """Names of the rules each row fails, and of those it leaves undecided."""
    failed = F.array(*[F.when(~F.col(r.name), F.lit(r.name)) for r in rules])
    undecided = F.array(*[F.when(F.col(r.name).isNull(), F.lit(r.name)) for r in rules])
    return {
        "regras_falhas": F.filter(failed, lambda x: x.isNotNull()),
        "regras_indefinidas": F.filter(undecided, lambda x: x.isNotNull()),
    }


def is_good(verdict: str = VERDICT) -> Column:
    """True only for a decided, passing verdict."""
    return F.coalesce(F.col(verdict), F.lit(False))


def quarantine(report: DataFrame, rules: Sequence[Rule], keep: Sequence[str]) -> DataFrame:
    """Rows that are not good records (verdict false or NULL), naming their rules."""
    named = [column.alias(name) for name, column in quarantine_columns(rules).items()]
    return report.where(~is_good()).select(*keep, *named)
