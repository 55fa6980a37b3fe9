"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so that a policy (a named, versioned set of rules)
or an ablation of it is a bitwise test on stored numbers and never reads the
texts again.  Everything runs as built-in column functions on single rows:
there is no shuffle before the ablation counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecurate.llm.storage import text_or_empty

WHITESPACE = " \t\n\x0b\f\r"
WINDOW_WORDS = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_word_lines", "n_dup_lines", "n_repeat_words")

# Rule name -> when a document fails it.  A rule's place is its bit: append new rules, never reorder.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols_in_words": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_word_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

# Policy version -> the rules that reject a document.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": ("too_few_words", "repeated_passages", "symbols_in_words", "repeated_lines", "odd_word_length"),
    # Clean texts such as lists and verse repeat lines too, so that rule alone rejects nothing.
    "v2": ("too_few_words", "repeated_passages", "symbols_in_words", "odd_word_length"),
}
CURRENT = "v2"


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failures: str = "failures") -> Column:
    """True where no rule of ``policy`` failed."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it, also for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window of WINDOW_WORDS that occurs more than once."""
    last = F.size(words) - WINDOW_WORDS
    window = lambda i: F.xxhash64(*(F.get(words, i + ahead) for ahead in range(WINDOW_WORDS)))
    windows = F.when(last > 0, F.transform(F.sequence(F.lit(0), last), window)).otherwise(F.array(F.lit(0).cast("bigint")))

    def covered(found: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        equal = lambda x, i: F.coalesce(x["h"] == F.get(found, i)["h"], F.lit(False))
        places = F.transform(F.filter(found, lambda x, i: equal(x, i - 1) | equal(x, i + 1)), lambda x: x["i"])
        return F.aggregate(
            F.sort_array(places),
            F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words")),
            lambda seen, at: F.struct(
                at.alias("last"), (seen["words"] + F.least(F.lit(WINDOW_WORDS), at - seen["last"])).alias("words")
            ),
            lambda seen: seen["words"],
        )

    def repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _with(placed, covered)).otherwise(0)

    return _with(windows, repeated)


def _measured(texts: DataFrame) -> DataFrame:
    """Adds the measurements to rows of ``__text`` (never null)."""
    trimmed = F.btrim("__text", F.lit(WHITESPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.transform(
        F.filter(F.split("__text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != ""),
        lambda line: F.xxhash64(line),
    )
    of_words = lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated")
    )
    of_lines = lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))
    found = texts.withColumns({"__words": _with(words, of_words), "__lines": _with(lines, of_lines)})
    return found.withColumns(
        {
            "n_words": F.col("__words.n").cast("long"),
            "word_chars": F.col("__words.chars").cast("long"),
            "n_symbols": F.length(F.regexp_replace("__text", r"[^#*$%&|<>]+", "")).cast("long"),
            "n_word_lines": F.col("__lines.n").cast("long"),
            "n_dup_lines": F.col("__lines.repeated").cast("long"),
            "n_repeat_words": F.col("__words.repeated").cast("long"),
        }
    )


def quality_ledger(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the ``keep`` columns, the measurements and ``failures``, a bit per failed rule.

    Words are runs of characters other than ASCII whitespace.  ``n_repeat_words``
    counts the words inside five-word windows that occur more than once in the
    text, the first occurrence included; ``n_dup_lines`` the lines with a word
    that equal an earlier line.  A null or empty text has no words and fails
    ``too_few_words``.  Repeated rows give repeated results; an empty table
    gives none.  The ``keep`` columns may carry any name but those of the results.
    """
    packed = documents.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("__row"), text_or_empty(f"`{text}`").alias("__text"))
    measured = _measured(packed)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.select("__row", *MEASURES, failures.cast("long").alias("failures")).select("__row.*", *MEASURES, "failures")


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: ``failed`` documents, and those ``kept_without`` it, which no other rule rejects.

    Reads only the ledger's failure bits, first reduced to a count per bit pattern.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << i).alias("bit")) for i, r in enumerate(RULES) if r in POLICIES[policy]))
    failed = F.col("bits").bitwiseAND(F.col("rule.bit")) != 0
    return (
        patterns.select("bits", "n", F.explode(rules).alias("rule"))
        .groupBy(F.col("rule.rule").alias("rule"))
        .agg(
            F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("rule.bit"), F.col("n")).otherwise(0)).alias("kept_without"),
        )
    )


def document_quality(documents: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The ledger of ``documents`` with ``base_failed`` and the verdict ``kept`` under ``policy``."""
    return quality_ledger(documents).withColumns({"base_failed": ~passes("base"), "kept": passes("base") & passes(policy)})


def accepted(documents: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The rows of ``documents`` that pass, with their own columns only."""
    packed = documents.select(F.struct("*").alias("row"), F.col("text"))
    return quality_ledger(packed, keep=("row",)).where(passes("base") & passes(policy)).select("row.*")
