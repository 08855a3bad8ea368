"""Offline evaluation of recommendations against held-out purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, expr, lit, sequence

from ceteris.workspace import materialize


def hold_out_latest(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows of ``owner``, ``item`` and ``bought_at`` by time into train and test sets of distinct pairs.

    Each pair is dated by its first purchase, so repeat purchases cause no leakage. An owner's latest items are held
    out only if there are earlier ones. Pairs without any date go to the train set; rows with null ids are dropped.
    """
    pairs = (
        purchases.dropna(subset=["owner", "item"])
        .groupBy("owner", "item")
        .agg(F.min("bought_at").alias("since"))
    )
    is_latest = "since = max(since) OVER (PARTITION BY owner) AND since > min(since) OVER (PARTITION BY owner)"
    flagged = materialize(
        pairs.selectExpr("owner", "item", f"ifnull({is_latest}, false) AS held_out")
    )
    return flagged.filter("NOT held_out").drop("held_out"), flagged.filter(
        "held_out"
    ).drop("held_out")


def ranking_metrics(recommended: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """Compute ranking metrics against the distinct ``relevant`` pairs, with one row per ``cutoff`` from 1 to k.

    Rates are averaged over the ``n_owners`` with relevant items, so an owner without recommendations counts as a miss.
    ``hit_rate`` is the fraction of owners with a hit, and ``reciprocal_rank`` is 1 / ``place`` of the first hit.
    ``ndcg`` discounts each hit by 1 / log2(place + 1) and normalizes by the ideal ranking.
    """
    top_items = recommended.filter(col("place") <= k).select("owner", "item", "place")
    joined = relevant.select("owner", "item").join(top_items, ["owner", "item"], "left")
    per_owner = joined.groupBy("owner").agg(
        count("*").alias("n_wanted"), collect_list("place").alias("places")
    )
    per_cutoff = per_owner.withColumn("cutoff", explode(sequence(lit(1), lit(k))))
    per_cutoff = per_cutoff.withColumn(
        "hits", expr("filter(places, place -> place <= cutoff)")
    )
    dcg_sql = "aggregate({}, 0D, (total, place) -> total + 1 / log2(place + 1))".format
    return per_cutoff.groupBy("cutoff").agg(
        expr("count(*) AS n_owners"),
        expr("sum(size(hits)) AS n_hits"),
        expr("avg(int(size(hits) > 0)) AS hit_rate"),
        expr("avg(size(hits) / cutoff) AS precision_rate"),
        expr("avg(size(hits) / n_wanted) AS recall"),
        expr("avg(ifnull(1 / array_min(hits), 0)) AS reciprocal_rank"),
        expr(
            f"avg({dcg_sql('hits')} / {dcg_sql('sequence(1L, least(cutoff, n_wanted))')}) AS ndcg"
        ),
    )
