"""Test the tuned classifiers' holdout accuracy against an unpenalised logistic regression baseline."""

import json

import numpy as np
import pandas as pd
import pytest

from ceteris.plans.income import classifiers
from ceteris.plans.income.records import FACTORS, NUMBERS
from tests.support.cart import build_classification_nodes
from tests.support.tables import to_sorted_rows
from tests.support.textbook import logistic, with_intercept, z_scores

ACCURACY_TOLERANCES = {
    "logit": 0.02,
    "tree": 0.07,
    "nnet": 0.04,
    "knn": 0.08,
    "svm": 0.08,
}


def logit_accuracy(people: pd.DataFrame) -> float:
    x = with_intercept(
        z_scores(people[NUMBERS]), pd.get_dummies(people[FACTORS], drop_first=True)
    )
    x_train = x[~people.is_test]
    y = people.label[~people.is_test]
    beta = np.zeros(x.shape[1])
    for _ in range(15):
        p = logistic(x_train @ beta)
        beta += np.linalg.solve(
            (x_train.T * p * (1 - p)) @ x_train + 1e-8 * np.eye(len(beta)),
            x_train.T @ (y - p),
        )
    return np.mean((x[people.is_test] @ beta > 0) == people.label[people.is_test])


@pytest.mark.parametrize(
    "algorithm, job",
    [
        ("logit", classifiers.income_logit_lasso),
        ("tree", classifiers.income_decision_tree),
        ("nnet", classifiers.income_neural_net),
        ("knn", classifiers.income_nearest_neighbours),
        ("svm", classifiers.income_kernel_svm),
    ],
)
def test_classifier_scores_all_test_rows_and_meets_accuracy_threshold(
    tables, algorithm, job
):
    people = tables.stated("census_recode").to_pandas().sort_values("person_id")
    result = tables.run(job).sort_values("person_id")
    assert np.array_equal(
        result[["person_id", "label"]], people[people.is_test][["person_id", "label"]]
    )
    assert result.notna().all(axis=None)
    accuracy = np.mean(result.predicted == result.label)
    assert accuracy >= logit_accuracy(people) - ACCURACY_TOLERANCES[algorithm]
    assert accuracy > max(result.label.mean(), 1 - result.label.mean())
    assert abs(accuracy - result.cv_accuracy.iloc[0]) < 0.05
    for score_col, threshold in (("probability", 0.5), ("score", 0.0)):
        if score_col in result:
            assert list(result.predicted) == list(result[score_col] > threshold)


def test_tree_rules_match_exhaustive_search(tables):
    train = tables.stated("census_recode").to_pandas().query("not is_test")
    assert to_sorted_rows(
        tables.outcome("income_tree_rules")[0]
    ) == build_classification_nodes(train, NUMBERS + FACTORS, 20, 10, "0.001")


def test_leaderboard(tables):
    people = tables.stated("census_recode").to_pandas()
    result = tables.run(classifiers.income_classifier_leaderboard).set_index(
        "algorithm"
    )
    assert result.n_settings.to_dict() == {
        "logit": 50,
        "tree": 100,
        "nnet": 100,
        "knn": 30,
        "svm": 36,
    }
    assert set(result.n_test) == {people.is_test.sum()} and set(result.n_train) == {
        (~people.is_test).sum()
    }
    assert (
        result.test_accuracy + pd.Series(ACCURACY_TOLERANCES) >= logit_accuracy(people)
    ).all()
    assert json.loads(result.best_params["tree"]).keys() == {
        "tree_depth",
        "min_n",
        "cost_complexity",
    }
    assert json.loads(result.best_params["knn"])["k"] in range(1, 31)


def test_logit_cv_accuracy_drops_to_majority_class_baseline(tables):
    train = tables.stated("census_recode").to_pandas().query("not is_test")
    curve = tables.run(classifiers.income_logit_cv_curve).set_index("penalty")
    assert len(curve) == 50 and list(curve.cv_accuracy[curve.is_best]) == [
        curve.cv_accuracy.max()
    ]
    assert curve.cv_accuracy[1.0] == pytest.approx(
        1 - train.groupby("fold").label.mean().mean()
    )


def test_tree_ensembles_as_classifiers(tables):
    people = tables.stated("census_recode").to_pandas()
    result = tables.run(classifiers.income_tree_ensembles).set_index("model")
    assert set(result.index) == {"tree", "bagged", "forest", "boosted", "blend"}
    assert set(result.tp + result.fp + result.fn + result.tn) == {people.is_test.sum()}
    assert result.accuracy["blend"] >= logit_accuracy(people) - 0.04
