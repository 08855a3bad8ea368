"""Coefficient tables, in long format for downstream processing and wide format for display."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ceteris.expressions import quoted
from ceteris.frames import create_local_df
from ceteris.models.estimates import Estimates

Record = Mapping[str, Any]


@dataclass(frozen=True)
class SignificanceStars:
    """Significance symbols, strongest first, with cutoffs as lower bounds on |t| or upper bounds on the p-value."""

    cutoffs: Mapping[str, float]
    by_p_value: bool = False

    def of(self, record: Record) -> str:
        if not record.get("std_error"):
            return ""
        t_ratio = abs(record["estimate"] / record["std_error"])
        for symbol, cutoff in self.cutoffs.items():
            if record["p_value"] < cutoff if self.by_p_value else t_ratio > cutoff:
                return symbol
        return ""


# Conventional two-sided significance thresholds.
T_STARS = SignificanceStars({"***": 2.58, "**": 1.96, "*": 1.645})
P_STARS = SignificanceStars(
    {"***": 0.001, "**": 0.01, "*": 0.05, "+": 0.1}, by_p_value=True
)


def coefficient_table(
    spark: SparkSession, model: Estimates | None, schema: str
) -> DataFrame:
    """Return one row per term with the fields in ``schema``, or an empty DataFrame if ``model`` is None."""
    return create_local_df(spark, model.records() if model else [], schema)


def labelled_records(
    models: Mapping[str, Estimates | None], label_key: str
) -> list[dict[str, Any]]:
    """Return the records of all fitted models, each with its model's name under ``label_key``."""
    return [
        record | {label_key: name}
        for name, model in models.items()
        if model
        for record in model.records()
    ]


def side_by_side(
    spark: SparkSession,
    records: Iterable[Record],
    label_key: str,
    statistics: Sequence[str] = ("n_obs",),
    stars: SignificanceStars = T_STARS,
    models: Sequence[str] = (),
) -> DataFrame:
    """Pivot records to one string column per model, with one numbered row per term and then one per statistic.

    Models listed in ``models`` come first, and get a column even if they have no records.
    """
    records = list(records)
    table = {
        name: {} for name in [*(record["term"] for record in records), *statistics]
    }
    for record in records:
        std_error_text = (
            f" ({record['std_error']:.4f})"
            if record.get("std_error") is not None
            else ""
        )
        table[record["term"]][
            record[label_key]
        ] = f"{record['estimate']:.4f}{stars.of(record)}{std_error_text}"
        for name in statistics:
            if (value := record.get(name)) is not None:
                table[name][record[label_key]] = (
                    f"{value:,}" if isinstance(value, int) else f"{value:.3f}"
                )
    models = dict.fromkeys([*models, *(record[label_key] for record in records)])
    schema = ", ".join(
        ["line_no int", "term string", *(f"{quoted(name)} string" for name in models)]
    )
    rows = [
        cells | {"line_no": line_no, "term": name}
        for line_no, (name, cells) in enumerate(table.items(), 1)
    ]
    return create_local_df(spark, rows, schema)
