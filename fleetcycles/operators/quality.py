"""Rule-based data quality: named checks, failure lists and quarantine.

A rule is a name and a Boolean condition that is true for a passing row.  A
condition that is NULL fails, so a NULL latitude breaks both its not-null rule
and its range rule.  Checking a table adds one array column holding the names
of the rules each row failed, in rule order, each once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECKS_COL = "quality_checks"


@dataclass(frozen=True)
class Rule:
    """A named check; ``condition`` is true for rows that pass.

    The condition is a Column, or SQL text such as ``"amount >= 0"``; rule
    lists written as SQL text are combined into a single expression.
    """

    name: str
    condition: Column | str


# Built-in checks, as SQL text.

def not_null(c: str) -> str:
    return f"`{c}` IS NOT NULL"


def valid_latitude(c: str) -> str:
    return f"`{c}` BETWEEN -90 AND 90"


def valid_longitude(c: str) -> str:
    return f"`{c}` BETWEEN -180 AND 180"


def not_after(start: str, end: str) -> str:
    """Start is not after end; equal passes."""
    return f"`{start}` <= `{end}`"


def non_negative(c: str) -> str:
    return f"`{c}` >= 0"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def reason(rule: Rule) -> Column:
    """NULL when the rule passes; its name when the condition is false or NULL."""
    if isinstance(rule.condition, str):
        return F.expr(_reason_sql(rule))
    return F.when(rule.condition, F.lit(None).cast("string")).otherwise(F.lit(rule.name))


def _reason_sql(rule: Rule) -> str:
    return f"CASE WHEN {rule.condition} THEN CAST(NULL AS STRING) ELSE {_quoted(rule.name)} END"


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the failed rules, in rule order, each once; empty if clean."""
    if all(isinstance(r.condition, str) for r in rules):
        parts = ", ".join(_reason_sql(r) for r in rules)
        return F.expr(f"array_distinct(array_compact(array({parts})))")
    return F.array_distinct(F.array_compact(F.array(*[reason(r) for r in rules])))


def check(df: DataFrame, rules: Sequence[Rule], checks_col: str = CHECKS_COL) -> DataFrame:
    """Add the list of failed rule names to every row."""
    return df.withColumn(checks_col, failed_rules(rules))


def split_checked(checked: DataFrame, checks_col: str = CHECKS_COL) -> tuple[DataFrame, DataFrame]:
    """(clean rows without the check column, rejected rows with it)."""
    failed = F.size(checks_col) > 0
    return checked.where(~failed).drop(checks_col), checked.where(failed)


def mark_latest(df: DataFrame, key: str, order: Sequence[str], uid: str,
                out: str = "_is_latest") -> DataFrame:
    """Flag the one row per ``key`` that ranks first, NULL keys forming one group.

    Rows rank by ``order`` descending with NULLs last; ``uid`` breaks ties
    between exact copies so exactly one copy wins.  The winner is found with
    a grouped max, which Spark pre-aggregates on the map side, so a hot key
    (the NULL group, or one id delivered very many times) never has to be
    sorted in a single task.  Keys are counted first, as a key's single row needs
    no comparison.  Rows meet the repeated keys, and then their key's winner, in
    equi-joins that share one shuffle of the rows, and that adaptive execution can
    split when a key is skewed.
    """
    rank = F.struct(*[F.col(c) for c in order], F.col(uid))
    repeated = df.groupBy(F.col(key).alias("_w_key")).agg(F.count(F.lit(1)).alias("_w_rows")).where("_w_rows > 1")
    best = (df.join(repeated, df[key].eqNullSafe(repeated["_w_key"]), "left_semi")
            .groupBy(F.col(key).alias("_w_key")).agg(F.max(rank).alias("_w_best")))
    joined = df.join(best, df[key].eqNullSafe(best["_w_key"]), "left")
    latest = F.col("_w_best").isNull() | (rank == F.col("_w_best"))
    return joined.withColumn(out, latest).drop("_w_key", "_w_best")
