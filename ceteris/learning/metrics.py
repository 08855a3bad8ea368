"""Evaluation metrics for regression and binary classification, overall or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ceteris.operators.ordering import running_totals, with_value_blocks
from ceteris.workspace import checkpoint


def regression_metrics(
    df: DataFrame, outcome: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_obs``, ``mse``, ``rmse``, ``mae`` and ``r2``. The baseline for ``r2`` is the group mean."""
    errors_df = df.selectExpr(
        *by, f"{outcome} AS y", f"{outcome} - {prediction} AS error"
    ).dropna(subset="error")
    return errors_df.groupBy(*by).agg(
        expr("count(*) AS n_obs"),
        expr("avg(error * error) AS mse"),
        expr("sqrt(avg(error * error)) AS rmse"),
        expr("avg(abs(error)) AS mae"),
        expr(
            "if(min(y) < max(y), 1 - try_divide(avg(error * error), var_pop(y)), NULL) AS r2"
        ),
    )


def classification_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix and derived metrics, with 1 as the positive class.

    Null predictions are counted in ``n_unscored``.
    """
    counts_df = df.groupBy(*by).agg(
        expr(f"count_if({label} = 1 AND {prediction} = 1) AS tp"),
        expr(f"count_if({label} = 0 AND {prediction} = 1) AS fp"),
        expr(f"count_if({label} = 1 AND {prediction} = 0) AS fn"),
        expr(f"count_if({label} = 0 AND {prediction} = 0) AS tn"),
        expr(f"count_if({prediction} IS NULL) AS n_unscored"),
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(tn, tn + fp) AS specificity",
        "try_divide(tp, tp + fp) AS precision_rate",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """Compute the ROC curve, with one row per distinct score.

    Each row treats scores at or above its ``cutoff`` as positive; ``point_no`` ranks the cutoffs in descending order.
    ``auc`` is the same on every row: the probability that a positive scores higher than a negative, with ties
    counting half. Rows without a score or a 0/1 label are dropped, and ratios with a zero denominator are null.

    Rows are aggregated by score first and running totals are computed in blocks, so this scales to any number
    of tied or distinct scores.
    """
    scored_df = (
        df.selectExpr(f"-double({score}) AS value", f"int({label}) AS label")
        .dropna()
        .filter("label IN (0, 1)")
    )
    counts_df = scored_df.groupBy("value").agg(
        expr("count_if(label = 1) AS ones"), expr("count_if(label = 0) AS zeros")
    )
    blocks_df = with_value_blocks(checkpoint(counts_df)).withColumn("points", lit(1))
    cumulative_df = running_totals(
        blocks_df, ["points", "ones", "zeros"], [], "value", "int(block)"
    )
    points_df = checkpoint(
        cumulative_df.selectExpr(
            "*", "ones_before + ones AS tp", "zeros_before + zeros AS fp"
        )
    )
    auc = points_df.selectExpr(
        "sum(try_divide(zeros, zeros_total) * try_divide(tp - ones / 2, ones_total))"
    ).first()[0]
    return points_df.selectExpr(
        "points_before + 1 AS point_no",
        "0 - value AS cutoff",
        "tp",
        "fp",
        "try_divide(tp, ones_total) AS recall",
        "try_divide(fp, zeros_total) AS false_positive_rate",
        "tp / (tp + fp) AS precision_rate",
        "2 * tp / (tp + fp + ones_total) AS f1",
    ).withColumn("auc", lit(auc).cast("double"))
