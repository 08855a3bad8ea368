"""Jobs that recommend products a customer has not yet purchased."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ceteris.features.scaling import build_z_score_expressions
from ceteris.frames import run_concurrently, estimate_num_partitions
from ceteris.functions.parsing import finite_or_null
from ceteris.functions.probability import zero_below
from ceteris.neighbours.evaluation import hold_out_latest, ranking_metrics
from ceteris.neighbours.points import as_points
from ceteris.neighbours.recommend import (
    Recommender,
    by_both,
    by_popularity,
    by_similar_items,
    by_similar_owners,
)
from ceteris.neighbours.sets import OwnerSearch
from ceteris.operators.relational import union_by_name
from ceteris.plans.catalog import job
from ceteris.sources.tables import read_table
from ceteris.workspace import materialize

PRODUCT_FEATURES = ["p_size", "p_retailprice"]

_OUTPUT_COLUMNS = ["owner AS customer_id", "place", "item AS product_id"]


@job
def recommend_collaborative(
    spark: SparkSession, data_dir: str, *, k: int = 5, neighbours: int = 10
) -> DataFrame:
    """Recommend products bought by the customers with the most similar purchase histories."""
    return by_similar_owners(
        _load_purchases(spark, data_dir), k, neighbours
    ).selectExpr(*_OUTPUT_COLUMNS, "n_votes")


@job
def recommend_content(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Recommend the products closest in size and price to a customer's average purchase."""
    recommendations = by_similar_items(
        _load_purchases(spark, data_dir), _load_product_vectors(spark, data_dir), k
    )
    return recommendations.withColumn(
        "distance", zero_below("distance", 1e-9)
    ).selectExpr(*_OUTPUT_COLUMNS, "distance")


@job
def recommend_hybrid(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    neighbours: int = 10,
    vote_weight: float = 0.5
) -> DataFrame:
    """Recommend products using a weighted blend of collaborative filtering votes and content similarity."""
    recommendations = by_both(
        _load_purchases(spark, data_dir),
        _load_product_vectors(spark, data_dir),
        k,
        neighbours,
        vote_weight,
    )
    return recommendations.selectExpr(*_OUTPUT_COLUMNS, "score", "n_votes", "distance")


@job
def recommend_popular(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Recommend the products bought by the most customers."""
    return by_popularity(_load_purchases(spark, data_dir), k).selectExpr(
        *_OUTPUT_COLUMNS, "n_owners"
    )


@job
def similar_customers(
    spark: SparkSession, data_dir: str, *, neighbours: int = 10
) -> DataFrame:
    """List each customer's nearest neighbours by purchase history, to explain the collaborative filtering votes."""
    nearest_neighbours = OwnerSearch(_load_purchases(spark, data_dir), neighbours).best
    return nearest_neighbours.selectExpr(
        "owner AS customer_id", "place", "other AS neighbour_id", "similarity"
    )


@job
def recommend_holdout_metrics(
    spark: SparkSession, data_dir: str, *, k: int = 5, neighbours: int = 10
) -> DataFrame:
    """Evaluate the four recommenders on a holdout set of each customer's latest first-time purchases."""
    (train_df, holdout_df), products = hold_out_latest(
        _load_order_lines(spark, data_dir)
    ), _load_product_vectors(spark, data_dir)
    recommender = Recommender(train_df, k, products, neighbours)
    methods = {
        "popular": partial(by_popularity, train_df, k),
        "collaborative": recommender.by_similar_owners,
        "content": recommender.by_similar_items,
    }
    rankings = [
        *zip(methods, run_concurrently(spark, methods.values())),
        ("hybrid", recommender.by_both()),
    ]
    return union_by_name(
        [
            ranking_metrics(df, holdout_df, k).select(lit(name).alias("method"), "*")
            for name, df in rankings
        ]
    )


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = _load_order_lines(spark, data_dir).select("owner", "item").distinct()
    return materialize(purchases.sortWithinPartitions("owner", "item"))


def _load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders")
    orders = orders.selectExpr(
        "o_orderkey AS order_id", "o_custkey AS owner", "o_orderdate AS bought_at"
    )
    line_items = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS order_id", "l_partkey AS item"
    )
    order_lines = line_items.join(orders, "order_id").filter(
        "owner IS NOT NULL AND item IS NOT NULL"
    )
    return order_lines.repartition(
        estimate_num_partitions(line_items, line_items.count()), "owner"
    )


def _load_product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    features = [finite_or_null(name).alias(name) for name in PRODUCT_FEATURES]
    products = (
        read_table(spark, data_dir, "part").select("p_partkey", *features).dropna()
    )
    return as_points(
        products,
        "p_partkey",
        build_z_score_expressions(products, PRODUCT_FEATURES).values(),
    )
