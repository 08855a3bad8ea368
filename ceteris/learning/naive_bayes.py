"""Naive Bayes for a 0/1 label with mixed categorical and numeric features, which MLlib does not support.

The model is a sum of log-odds for label 1. A level seen in only one class has infinite log-odds, so the
probability is undefined for a row with two such conflicting levels, as it is for a row with an unseen level.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ceteris.expressions import literal, quoted
from ceteris.operators.joins import lookup
from ceteris.workspace import checkpoint

# Maximum total number of levels to inline in the scoring expression. Above this, a lookup join is used.
INLINE_LEVELS = 2_000


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted naive Bayes model.

    ``base`` is a SQL expression for the log-odds from the prior and the numeric features.
    ``levels`` holds the log-odds of each factor level.
    """

    factors: list[str]
    base: str
    levels: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1, or null where both classes have zero likelihood."""
        input_cols = df.columns
        level_rows = self.levels.limit(INLINE_LEVELS + 1).collect()
        for i, name in enumerate(self.factors):
            level_expr = f"string({quoted(name)})"
            if 0 < len(level_rows) <= INLINE_LEVELS:
                pairs = ", ".join(
                    f"{literal(row.level)}, {literal(row.odds)}"
                    for row in level_rows
                    if row.factor == i
                )
                df = df.withColumn(
                    f"_odds{i}", expr(f"try_element_at(map({pairs}), {level_expr})")
                )
            else:
                lookup_df = self.levels.filter(f"factor = {i}").selectExpr(
                    "level AS _level", f"odds AS _odds{i}"
                )
                df = lookup(
                    df.withColumn("_level", expr(level_expr)),
                    lookup_df,
                    ["_level"],
                    "left",
                )
        log_odds = " + ".join(
            [self.base, *(f"_odds{i}" for i in range(len(self.factors)))]
        )
        return df.selectExpr(
            *map(quoted, input_cols),
            f"nanvl(1 / (1 + exp(-({log_odds}))), NULL) AS probability",
        )


def naive_bayes(
    df: DataFrame, label: str, factors: Sequence[str], numeric_cols: Sequence[str]
) -> NaiveBayes:
    """Fit on the complete rows without smoothing. Numeric features are skipped unless they vary in both classes."""
    train_df = (
        df.select(label, *factors, *numeric_cols).dropna().filter(f"{label} IN (0, 1)")
    )
    stat_exprs = [
        f"struct(avg({x}), if(min({x}) < max({x}), stddev({x}), 0)) AS {x}"
        for x in map(quoted, numeric_cols)
    ]
    class_stats = {
        row[label]: row
        for row in train_df.groupBy(label)
        .agg(*map(expr, ["count(*) AS _n", *stat_exprs]))
        .collect()
    }
    class_counts = [class_stats[i]["_n"] if i in class_stats else 0 for i in (0, 1)]

    base_terms = [_build_log_ratio_sql(f"{class_counts[1]}D", f"{class_counts[0]}D")]
    for name in numeric_cols:
        if all(class_counts) and all(row[name][1] for row in class_stats.values()):
            base_terms.append(
                f"{_build_normal_logpdf_sql(name, *class_stats[1][name])} - {_build_normal_logpdf_sql(name, *class_stats[0][name])}"
            )

    levels_sql = ", ".join(f"string({quoted(name)})" for name in factors)
    likelihood_exprs = [
        f"count_if({label} = {i}) / {max(class_counts[i], 1)}" for i in (0, 1)
    ]
    by_level = train_df.selectExpr(
        label, f"posexplode(array({levels_sql})) AS (factor, level)"
    ).groupBy("factor", "level")
    log_odds_df = by_level.agg(
        expr(
            f"{_build_log_ratio_sql(likelihood_exprs[1], likelihood_exprs[0])} AS odds"
        )
    )
    return NaiveBayes(list(factors), " + ".join(base_terms), checkpoint(log_odds_df))


def _build_log_ratio_sql(numerator: str, denominator: str) -> str:
    return f"(ifnull(ln({numerator}), {literal(-math.inf)}) - ifnull(ln({denominator}), {literal(-math.inf)}))"


def _build_normal_logpdf_sql(name: str, mean: float, stddev: float) -> str:
    z = f"({quoted(name)} - {literal(mean)}) / {literal(stddev)}"
    return f"({literal(-math.log(stddev))} - pow({z}, 2) / 2)"
