"""Regression models for predicting home values."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from ceteris.expressions import as_terms, literal
from ceteris.features.base import DeriveColumns
from ceteris.features.polynomials import OrthogonalPolynomials
from ceteris.features.scaling import Standardize
from ceteris.features.storage import read_recipes, serialize_recipes
from ceteris.frames import create_local_df
from ceteris.functions.probability import zero_below
from ceteris.learning.ensembles import BINS, PREDICTIONS, fit_tree_ensembles
from ceteris.learning.metrics import regression_metrics
from ceteris.learning.penalty_search import PenaltySearch, PolynomialModel
from ceteris.learning.pruning import cross_validate_sizes
from ceteris.learning.regression_tree import regression_tree
from ceteris.learning.tuning import log_spaced
from ceteris.models.estimates import attempt
from ceteris.models.linear import LinearProblem, ols
from ceteris.models.penalized import elastic_net, elastic_net_path
from ceteris.operators.relational import union_by_name
from ceteris.plans.catalog import job
from ceteris.plans.downloads.files import housing_file_load
from ceteris.plans.housing.tracts import PREDICTORS, read_tracts
from ceteris.sources.outputs import OutputFolder

CONTINUOUS_PREDICTORS = [name for name in PREDICTORS if name != "chas"]
DEGREE = 6
PENALTIES = log_spaced(1e-10, 1, 50)
MIXTURES = {"lasso": 1.0, "ridge": 0.0}

_DERIVED_COLUMNS = {
    "log_medv": "ln(medv)",
    "interaction": " * ".join(CONTINUOUS_PREDICTORS),
}
_DEGREES = dict.fromkeys(CONTINUOUS_PREDICTORS, DEGREE) | {"interaction": 1, "chas": 1}


def build_housing_pipeline() -> Pipeline:
    """Build a pipeline that adds the log outcome and the continuous predictors' interaction and polynomial terms."""
    return Pipeline(
        stages=[
            DeriveColumns(_DERIVED_COLUMNS),
            OrthogonalPolynomials(CONTINUOUS_PREDICTORS, DEGREE),
        ]
    )


@job
def housing_recipe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature pipeline on the training set and transform all tracts, with one row per tract and predictor."""
    tracts = read_tracts(spark, data_dir)
    features = (
        build_housing_pipeline().fit(tracts.filter("NOT is_test")).transform(tracts)
    )
    degree_columns = [f"p{degree}" for degree in range(1, DEGREE + 1)]
    stack_args = ", ".join(
        ", ".join([f"'{name}'", *(f"{name}_{suffix}" for suffix in degree_columns)])
        for name in CONTINUOUS_PREDICTORS
    )
    unpivoted = features.selectExpr(
        "*",
        f"stack({len(CONTINUOUS_PREDICTORS)}, {stack_args}) AS (variable, {', '.join(degree_columns)})",
    )
    return unpivoted.select(
        "tract_id",
        "variable",
        "is_test",
        *degree_columns,
        "log_medv",
        "interaction",
        "chas",
    )


@job
def housing_ridge_cv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six-fold cross-validated RMSE of ridge regression for each penalty in the grid."""
    search = _search_penalties(
        DeriveColumns(_DERIVED_COLUMNS).transform(read_tracts(spark, data_dir))
    )
    cv_errors = search.curve(PENALTIES, MIXTURES["ridge"]) if search else []
    records = [
        {"grid_no": i, "penalty": PENALTIES[i], "cv_rmse": rmse}
        for i, rmse in enumerate(cv_errors)
    ]
    return create_local_df(
        spark, records, "grid_no int, penalty double, cv_rmse double"
    )


@job
def housing_penalized_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    from_files: bool = False,
) -> DataFrame:
    """Tune lasso and ridge on polynomial features, refit both, and report training and test RMSE.

    With ``from_files``, ``data_dir`` contains headerless, whitespace-delimited files.
    """
    tracts = DeriveColumns(_DERIVED_COLUMNS).transform(
        read_tracts(spark, data_dir, from_files)
    )
    results = []
    if search := _search_penalties(tracts):
        train_stats = search.training()
        test_stats = search.summarize(tracts.filter("is_test"))
        dimensions = {
            "n_train": train_stats[0],
            "n_test": test_stats[0] if test_stats else 0,
            "n_features": sum(_DEGREES.values()),
        }
        for name, mixture in MIXTURES.items():
            model = search.best(PENALTIES, mixture)
            metrics = {
                "cv_rmse": model.cv_rmse,
                "train_rmse": model.rmse(train_stats),
                "test_rmse": model.rmse(test_stats),
            }
            results.append(
                {"model": name, "penalty": model.penalty} | metrics | dimensions
            )
    OutputFolder(spark, out_dir).save_summary("housing_study", results)
    schema = (
        "model string, penalty double, cv_rmse double, train_rmse double, test_rmse double, "
        "n_train bigint, n_test bigint, n_features int"
    )
    return create_local_df(spark, results, schema)


@job
def housing_delivery_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    skip_training: bool = False,
) -> DataFrame:
    """Save the tuned lasso and ridge scoring pipelines, and score every record in the fetched files.

    With ``skip_training``, the models saved in ``out_dir`` are used and the training table is not read.
    """
    output = OutputFolder(spark, out_dir)
    if not skip_training:
        search = _search_penalties(
            DeriveColumns(_DERIVED_COLUMNS).transform(read_tracts(spark, data_dir))
        )
        best_models = (
            {
                name: search.best(PENALTIES, mixture)
                for name, mixture in MIXTURES.items()
            }
            if search
            else {}
        )
        output.save(
            "housing_models",
            serialize_recipes(
                spark,
                {
                    name: _build_scoring_steps(model)
                    for name, model in best_models.items()
                },
            ),
        )
    records = housing_file_load(spark, data_dir, output.root)
    scored = {
        name: model.transform(records)
        for name, model in read_recipes(output.table("housing_models")).items()
    }
    schema = "fetch_id bigint, line_no int, model string, penalty double, predicted double, log_medv double"
    empty_df = create_local_df(spark, [], schema)
    return (
        union_by_name(scored, "model").select(empty_df.columns) if scored else empty_df
    )


@job
def housing_elastic_net(
    spark: SparkSession, data_dir: str, *, penalty: float = 0.01, mixture: float = 0.5
) -> DataFrame:
    """Fit an elastic net model of log home value and return its coefficients on standardised predictors."""
    model = attempt(
        elastic_net,
        read_tracts(spark, data_dir),
        "log_medv",
        PREDICTORS,
        penalty,
        mixture,
    )
    records = model.standardized_records() if model else []
    return create_local_df(
        spark, records, "term string, estimate double, objective double, n_obs bigint"
    )


@job
def housing_lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso regularisation path on standardised predictors, showing where each coefficient reaches zero."""
    path = attempt(
        elastic_net_path,
        read_tracts(spark, data_dir),
        "log_medv",
        PREDICTORS,
        PENALTIES,
        MIXTURES["lasso"],
    )
    records = [
        record for model in path or [] for record in model.standardized_records()
    ]
    return create_local_df(
        spark, records, "penalty double, term string, estimate double, objective double"
    )


@job
def housing_ols_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS model on the training set and report regression metrics for the training and test sets."""
    tracts = read_tracts(spark, data_dir).selectExpr(
        "*", "if(is_test, 'test', 'train') AS split_name"
    )
    terms = as_terms(PREDICTORS) | {
        "crim_nox": "crim * nox",
        "dis_sq": "dis * dis",
        "nox_sq": "nox * nox",
    }
    model = attempt(ols, tracts.filter("NOT is_test"), "log_medv", terms)
    if not model:
        return create_local_df(
            spark,
            [],
            "split_name string, n_obs bigint, mse double, rmse double, mae double, r2 double",
        )
    return regression_metrics(
        model.predict(tracts), "log_medv", "prediction", ["split_name"]
    )


@job
def linear_fit_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rate: float = 0.03,
) -> DataFrame:
    """Compare least squares, gradient descent and maximum likelihood estimates of the same linear model."""
    tracts = read_tracts(spark, data_dir)
    problem = LinearProblem.of(
        tracts, "log_medv", Standardize(PREDICTORS).learn(tracts)
    )
    records, summary = attempt(_compare_methods, problem, rate) or (
        [],
        {"unique_fit": False},
    )
    schema = (
        "term string, ols_estimate double, std_error double, gd_estimate double, mle_estimate double, "
        "mle_sigma double, log_lik double, gd_steps int, n_obs bigint"
    )
    output = OutputFolder(spark, out_dir)
    output.save_summary("linear_fit_summary", [summary])
    return output.save("linear_fit_comparison", create_local_df(spark, records, schema))


@job
def housing_tree_ensembles(
    spark: SparkSession, data_dir: str, *, seed: int = 100, bins: int = BINS
) -> DataFrame:
    """Predict test set home values with a tree, bagging, a random forest, boosting and a blend of the last three."""
    tracts = read_tracts(spark, data_dir)
    value_columns = ["log_medv", *PREDICTIONS]
    model = attempt(
        fit_tree_ensembles,
        tracts.filter("NOT is_test"),
        "log_medv",
        PREDICTORS,
        bins=bins,
        seed=seed,
    )
    if not model:
        return create_local_df(
            spark,
            [],
            ", ".join(
                ["tract_id bigint", *(f"{name} double" for name in value_columns)]
            ),
        )
    return model.transform(tracts.filter("is_test")).select("tract_id", *value_columns)


@job
def housing_tree_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    tree_depth: int = 20,
    min_n: int = 10,
    cost_complexity: float = 0.001,
) -> DataFrame:
    """Fit a pruned regression tree of home values and return each node's split, row count, prediction and MSE."""
    train_df = read_tracts(spark, data_dir).filter("NOT is_test")
    tree = attempt(
        regression_tree,
        train_df,
        "log_medv",
        PREDICTORS,
        tree_depth,
        min_n,
        cost_complexity,
    )
    schema = "node_id bigint, variable string, threshold double, n_rows bigint, predicted double, mse double"
    return create_local_df(spark, tree.records() if tree else [], schema).withColumn(
        "mse", zero_below("mse", 1e-9)
    )


@job
def housing_tree_pruning(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 6,
    tree_depth: int = 20,
    min_n: int = 10,
    cost_complexity: float = 0.001,
) -> DataFrame:
    """Report training, cross-validated and test MSE along the tree's pruning path, and flag the selected size."""
    tracts = read_tracts(spark, data_dir)
    cv_args = f"pmod(tract_id, {folds})", folds, tree_depth, min_n, cost_complexity
    cv_result = attempt(
        cross_validate_sizes,
        tracts.filter("NOT is_test"),
        "log_medv",
        PREDICTORS,
        *cv_args,
    )
    records = list(cv_result.records()) if cv_result else []
    if (
        cv_result
        and (
            test_errors := cv_result.path.mean_squared_errors(
                tracts.filter("is_test"), "log_medv"
            )
        )
        is not None
    ):
        records = [
            record | {"test_mse": mse} for record, mse in zip(records, test_errors)
        ]
    schema = (
        "n_leaves int, cost_complexity double, train_mse double, cv_mse double, cv_se double, test_mse double, "
        "chosen boolean"
    )
    return create_local_df(spark, records, schema)


def _search_penalties(tracts: DataFrame) -> PenaltySearch | None:
    return attempt(
        PenaltySearch.of,
        tracts.filter("NOT is_test"),
        "log_medv",
        _DEGREES,
        "pmod(tract_id, 6)",
    )


def _build_scoring_steps(model: PolynomialModel) -> list[DeriveColumns]:
    """Build the pipeline stages that compute a prediction from raw predictors.

    The prediction is null if any predictor is null, even one whose coefficients are zero.
    """
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in PREDICTORS)
    outputs = {
        "penalty": literal(model.penalty),
        "predicted": f"if({not_null_sql}, {model.expression()}, NULL)",
    }
    return [DeriveColumns(_DERIVED_COLUMNS), DeriveColumns(outputs)]


def _compare_methods(problem: LinearProblem, rate: float) -> tuple[list[dict], dict]:
    """Return one record per term with all three estimates, and a summary of their agreement and convergence."""
    models = {
        "ols": problem.least_squares(),
        "gd": problem.gradient_descent(rate),
        "mle": problem.maximum_likelihood(),
    }
    mle_stats = models["mle"].statistics
    shared_stats = {
        "gd_steps": models["gd"].statistics["steps"],
        "mle_sigma": mle_stats["sigma"],
    } | mle_stats
    records, estimate_ranges = [], []
    for record in models["ols"].records():
        estimates = {
            f"{name}_estimate": model.coefficients[record["term"]]
            for name, model in models.items()
        }
        records.append(record | shared_stats | estimates)
        estimate_ranges.append(max(estimates.values()) - min(estimates.values()))
    converged = {
        f"{name}_converged": model.statistics.get("converged", True)
        for name, model in models.items()
    }
    return records, {"largest_gap": max(estimate_ranges)} | converged
