"""Tract similarity: clustering, principal component analysis and nearest neighbours."""

import functools

from pyspark.sql import DataFrame, SparkSession

from ceteris.features.scaling import build_z_score_expressions
from ceteris.frames import run_concurrently, create_local_df
from ceteris.learning.components import fit_pca
from ceteris.learning.gaussian_mixture import gaussian_mixture
from ceteris.learning.kmeans import kmeans, kmeans_path
from ceteris.learning.kmedians import kmedians
from ceteris.models.estimates import attempt
from ceteris.neighbours.points import as_points, neighbour_graph
from ceteris.operators.reshape import crosstab
from ceteris.plans.catalog import job
from ceteris.plans.housing.tracts import PREDICTORS
from ceteris.sources.outputs import OutputFolder
from ceteris.sources.tables import read_table

# Home age, distance to employment, pollution and room count. Cluster numbers are ordered by the first feature.
FEATURE_COLUMNS = ["age", "dis", "nox", "rm"]


@job
def tract_kmeans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 3,
    seed: int = 100,
) -> DataFrame:
    """Cluster tracts with k-means, and save the centroids and within-cluster sums of squares."""
    tracts, features = _read_standardized_features(spark, data_dir)
    model = attempt(kmeans, tracts, features, k, seed)
    if not model:
        return create_local_df(
            spark,
            [],
            "tract_id bigint, cluster_no int, cluster_size bigint, squared_distance double",
        )
    OutputFolder(spark, out_dir).save_summary("kmeans_centres", model.records())
    return model.assign(tracts).selectExpr(
        "tract_id", "cluster_no", "cluster_size", "distance AS squared_distance"
    )


@job
def tract_kmeans_elbow(
    spark: SparkSession, data_dir: str, *, max_k: int = 10, seed: int = 100
) -> DataFrame:
    """Compute the elbow curve: the within-cluster sum of squares for each k up to ``max_k``."""
    models_by_k = (
        attempt(
            kmeans_path,
            *_read_standardized_features(spark, data_dir),
            range(1, max_k + 1),
            seed,
        )
        or {}
    )
    records = [
        {
            "k": k,
            "n_obs": model.sizes.sum(),
            "total_ss": models_by_k[1].spreads.sum(),
            "within_ss": model.spreads.sum(),
        }
        for k, model in models_by_k.items()
    ]
    curve = create_local_df(
        spark, records, "k int, n_obs bigint, total_ss double, within_ss double"
    )
    return curve.selectExpr("*", "1 - within_ss / total_ss AS between_share")


@job
def tract_kmedians(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 3,
    seed: int = 100,
) -> DataFrame:
    """Cluster tracts with k-medians (Manhattan distance), and save the cluster centres."""
    tracts, features = _read_standardized_features(spark, data_dir)
    model = attempt(kmedians, tracts, features, k, seed)
    if not model:
        return create_local_df(
            spark, [], "tract_id bigint, cluster_no int, distance double"
        )
    OutputFolder(spark, out_dir).save_summary("kmedians_centres", model.records())
    return model.assign(tracts).select("tract_id", "cluster_no", "distance")


@job
def tract_gaussian_mixture(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 3,
    seed: int = 100,
) -> DataFrame:
    """Fit a Gaussian mixture, save its weights and means, and return each tract's component probabilities."""
    tracts, features = _read_standardized_features(spark, data_dir)
    value_columns = [*(f"p{i + 1}" for i in range(k)), "log_density"]
    model = attempt(gaussian_mixture, tracts, features, k, seed)
    if not model:
        return create_local_df(
            spark,
            [],
            ", ".join(
                [
                    "tract_id bigint, component int",
                    *(f"{name} double" for name in value_columns),
                ]
            ),
        )
    OutputFolder(spark, out_dir).save_summary("mixture_components", model.records())
    return model.assign(tracts).select("tract_id", "component", *value_columns)


@job
def tract_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loadings and explained variance ratios of the predictors' principal components."""
    pca = fit_pca(read_table(spark, data_dir, "tracts"), PREDICTORS)
    schema = "component int, variable string, loading double, eigenvalue double, variance_share double"
    return create_local_df(spark, pca.records(), schema)


@job
def tract_reduced_clustering(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 3,
    seed: int = 100,
) -> DataFrame:
    """Cluster tracts on the first three principal components with k-means and a Gaussian mixture.

    Saves both sets of cluster labels and their contingency table.
    """
    tracts = _read_complete_tracts(spark, data_dir, PREDICTORS)
    score_expressions = fit_pca(tracts, PREDICTORS).scores(3)
    if len(score_expressions) < 3:
        schema = "tract_id bigint, pc1 double, pc2 double, pc3 double, kmeans_no int, mixture_no int"
        return create_local_df(spark, [], schema)
    projected = tracts.selectExpr(
        "tract_id",
        *[f"{expression} AS {name}" for name, expression in score_expressions.items()],
    )
    fit_tasks = [
        functools.partial(estimator, projected, list(score_expressions), k, seed)
        for estimator in (kmeans, gaussian_mixture)
    ]
    kmeans_model, mixture_model = run_concurrently(spark, fit_tasks)
    assignments = mixture_model.assign(kmeans_model.assign(projected))
    labels = assignments.selectExpr(
        *projected.columns, "cluster_no AS kmeans_no", "component AS mixture_no"
    )

    output = OutputFolder(spark, out_dir)
    labels = output.save("tract_labels", labels)
    output.save_csv("label_agreement", crosstab(labels, "kmeans_no", "mixture_no"))
    return labels


@job
def tract_neighbour_graph(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Build the exact k-nearest-neighbour graph of tracts on four standardised features."""
    tracts, features = _read_standardized_features(spark, data_dir)
    return _format_neighbour_edges(
        neighbour_graph(as_points(tracts, "tract_id", features.values()), k)
    )


@job
def tract_neighbours_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    recall: float = 0.96,
    seed: int = 100,
) -> DataFrame:
    """Build an approximate k-nearest-neighbour graph of tracts on all predictors, targeting the given ``recall``."""
    tracts = _read_complete_tracts(spark, data_dir, PREDICTORS)
    # Projecting onto all principal components preserves distances and aligns cells with the high-variance directions.
    rotated_points = as_points(
        tracts, "tract_id", fit_pca(tracts, PREDICTORS).scores().values()
    )
    return _format_neighbour_edges(neighbour_graph(rotated_points, k, recall, seed))


def _read_complete_tracts(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    return read_table(spark, data_dir, "tracts").select("tract_id", *columns).dropna()


def _read_standardized_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, str]]:
    tracts = _read_complete_tracts(spark, data_dir, FEATURE_COLUMNS)
    return tracts, build_z_score_expressions(tracts, FEATURE_COLUMNS)


def _format_neighbour_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "id AS tract_id", "place", "neighbour_id", "sqrt(squared_distance) AS distance"
    )
