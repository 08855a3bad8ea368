"""Test the regression, discrete choice and imputation jobs against reference implementations."""

import math

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose
from ceteris.plans.households import choices
from ceteris.plans.insurance.insured_values import minibatch_gradient_fit
from ceteris.plans.wages import missing_wages, work_and_family
from tests.support.textbook import (
    assert_maximum_likelihood,
    fit_binary_choice,
    dynamic_log_lik,
    least_squares,
    logistic,
    normal_cdf,
    normal_pdf,
    two_sided_t_p_value,
    with_intercept,
)


def load_workers_with_indicators(tables) -> pd.DataFrame:
    workers = tables.read("workers")
    return workers.assign(
        college_grad=workers.college == "college grad",
        is_married=workers.married == "married",
    )


def tenure_design_matrix(rows: pd.DataFrame) -> np.ndarray:
    return with_intercept(
        rows.hgc,
        rows.college_grad,
        rows.tenure,
        rows.tenure**2,
        rows.age,
        rows.is_married,
    )


def experience_design_matrix(rows: pd.DataFrame) -> np.ndarray:
    return with_intercept(
        rows.hgc, rows.union_job, rows.college_grad, rows.exper, rows.exper**2
    )


def assert_fit(result: pd.DataFrame, fit, n_obs: int) -> None:
    assert_allclose(result.estimate, fit.beta, rtol=1e-7)
    assert_allclose(result.std_error, fit.errors, rtol=1e-7)
    assert set(result.n_obs) == {n_obs}


def test_wage_imputation_comparison(tables):
    sample = load_workers_with_indicators(tables).dropna(subset=["hgc", "tenure"])
    rows = sample.dropna(subset="age")
    x = tenure_design_matrix(rows)
    has_wage = rows.logwage.notna()
    complete_case_fit = least_squares(x[has_wage], rows.logwage[has_wage])
    result = dict(
        list(tables.run(missing_wages.wage_imputation_comparison).groupby("treatment"))
    )
    assert_fit(result["complete"], complete_case_fit, has_wage.sum())
    assert_fit(
        result["mean"],
        least_squares(x, rows.logwage.fillna(sample.logwage.mean())),
        len(rows),
    )
    assert_fit(
        result["predicted"],
        least_squares(x, rows.logwage.where(has_wage, x @ complete_case_fit.beta)),
        len(rows),
    )
    assert_allclose(result["complete"].r2, complete_case_fit.r2)


def test_wage_multiple_imputation(tables):
    sample = load_workers_with_indicators(tables).dropna(subset=["hgc", "tenure"])
    rows = sample.dropna(subset=["age", "logwage"])
    complete_case_fit = least_squares(tenure_design_matrix(rows), rows.logwage)
    terms = ["intercept", *missing_wages.TENURE_TERMS]
    result = (
        tables.run(missing_wages.wage_multiple_imputation).set_index("term").loc[terms]
    )
    assert set(result.n_obs) == {len(sample)} and set(result.n_imputations) == {20}
    assert (result.between_var > 0).all()
    assert_allclose(result.std_error**2, result.within_var + 1.05 * result.between_var)
    assert (
        abs(result.estimate["hgc"] - complete_case_fit.beta[1])
        < 2 * result.std_error["hgc"]
    )
    assert 0.8 < result.std_error["hgc"] / complete_case_fit.errors[1] < 1.25


def test_wage_heckman_two_step_and_comparison(tables):
    workers = load_workers_with_indicators(tables)
    sample = workers.dropna(subset=["hgc", "union_job", "college", "exper"])
    rows = sample.dropna(subset=["married", "kids"])
    z = with_intercept(rows[missing_wages.SELECTION_TERMS])
    has_wage = rows.logwage.notna().to_numpy()
    gamma = fit_binary_choice(z, has_wage, "probit").beta
    signed_index = np.where(has_wage, 1, -1) * (z @ gamma)
    inverse_mills = normal_pdf(signed_index) / normal_cdf(signed_index)
    d = inverse_mills * (inverse_mills + signed_index)
    gamma_cov = np.linalg.inv((z.T * d) @ z)
    x = np.column_stack([experience_design_matrix(rows), inverse_mills])[has_wage]
    z = z[has_wage]
    d = d[has_wage]
    outcome_fit = least_squares(x, rows.logwage[has_wage])
    sigma = math.sqrt(
        np.mean(outcome_fit.residuals**2) + outcome_fit.beta[-1] ** 2 * d.mean()
    )
    rho = outcome_fit.beta[-1] / sigma
    xdz = (x.T * d) @ z
    sandwich_meat = x.T @ x - rho**2 * (x.T * d) @ x + rho**2 * xdz @ gamma_cov @ xdz.T
    outcome_fit.errors = sigma * np.sqrt(
        np.diag(outcome_fit.bread @ sandwich_meat @ outcome_fit.bread)
    )

    equations = dict(
        list(tables.run(missing_wages.wage_heckman_two_step).groupby("equation"))
    )
    assert_allclose(
        equations["selection"][["estimate", "std_error"]].T,
        [gamma, np.sqrt(np.diag(gamma_cov))],
        rtol=1e-7,
    )
    assert_fit(equations["outcome"], outcome_fit, has_wage.sum())
    assert_allclose(equations["outcome"][["sigma", "rho"]], [[sigma, rho]] * 7)

    comparison = dict(
        list(tables.run(missing_wages.wage_selection_comparison).groupby("treatment"))
    )
    listwise = sample.dropna(subset="logwage")
    imputed_wages = sample.logwage.fillna(workers.logwage.mean())
    assert_fit(
        comparison["listwise"],
        least_squares(experience_design_matrix(listwise), listwise.logwage),
        len(listwise),
    )
    assert_fit(
        comparison["mean"],
        least_squares(experience_design_matrix(sample), imputed_wages),
        len(sample),
    )
    assert_allclose(comparison["heckman"].std_error, outcome_fit.errors[:-1])


def test_union_probit_and_counterfactual(tables):
    rows = load_workers_with_indicators(tables).query("union_job in (0, 1)")
    rows = rows.dropna(subset=["hgc", "college", "exper", "married", "kids"])
    x = with_intercept(rows[["hgc", "college_grad", "exper", "is_married", "kids"]])
    fit = fit_binary_choice(x, rows.union_job, "probit")
    result = tables.run(work_and_family.union_probit)
    assert_fit(result, fit, len(rows))
    assert_allclose(result.log_lik, fit.log_lik)
    assert_allclose(
        result.p_value,
        2 * normal_cdf(-abs(fit.beta / fit.errors)),
        rtol=1e-6,
        atol=1e-12,
    )
    before = normal_cdf(x @ fit.beta).mean()
    after = normal_cdf(x[:, :4] @ fit.beta[:4]).mean()
    assert_allclose(
        tables.run(work_and_family.union_counterfactual),
        [[before, after, after - before, len(rows)]],
    )

    comparison = tables.run(work_and_family.union_model_comparison).set_index("term")
    other_fits = {
        "linear": least_squares(x, rows.union_job),
        "logit": fit_binary_choice(x, rows.union_job, "logit"),
    }
    for name, model_fit in (other_fits | {"probit": fit}).items():
        assert (
            comparison.loc["hgc", name].replace("*", "")
            == f"{model_fit.beta[1]:.4f} ({model_fit.errors[1]:.4f})"
        )


def test_kids_poisson(tables):
    rows = (
        load_workers_with_indicators(tables)
        .query("kids >= 0")
        .dropna(subset=["age", "hgc", "married"])
    )
    x = with_intercept(rows[["age", "hgc", "is_married"]])
    kids = rows.kids.to_numpy()
    log_factorial_sum = sum(math.lgamma(count + 1) for count in kids)
    result = tables.run(work_and_family.kids_poisson)

    def log_lik(beta):
        return kids @ x @ beta - np.exp(x @ beta).sum() - log_factorial_sum

    assert_maximum_likelihood(
        log_lik, result.estimate, result.log_lik[0], result.std_error
    )


def test_heating_choice_models_and_counterfactual(tables):
    households = (
        tables.read("household_waves")
        .drop_duplicates()
        .dropna(subset=["income", "agehed", "rooms", "district"])
    )
    households = households[
        households.depvar.isin(["gc", "gr", "ec", "er", "hp"])
    ].sort_values(["household_id", "wave"])
    regressors = households[["agehed", "rooms", "income", "district"]].astype(
        {"income": int}
    )
    terms = pd.get_dummies(
        regressors, columns=["income", "district"], prefix_sep="=", drop_first=True
    )
    x = with_intercept(terms)
    names = ["intercept", *terms]
    fits = {
        link: fit_binary_choice(x, ~households.depvar.str.startswith("g"), link)
        for link in choices.LINKS
    }
    results = dict(list(tables.run(choices.heating_choice_models).groupby("link")))
    for link, fit in fits.items():
        assert list(results[link].term) == names
        assert_fit(results[link], fit, len(households))
        assert_allclose(results[link].log_lik, fit.log_lik)

    scored = tables.run(choices.heating_counterfactual).sort_values(
        ["household_id", "wave"]
    )
    beta = fits["logit"].beta
    assert_allclose(scored.p_logit, logistic(x @ beta))
    assert_allclose(scored.p_probit, normal_cdf(x @ fits["probit"].beta))
    assert_allclose(
        scored.p_policy,
        logistic(
            x @ (beta * np.where(np.isin(names, choices.HIGH_INCOME_TERMS), 4, 1))
        ),
    )
    assert_allclose(
        scored.p_five_rooms, logistic(with_intercept(terms.assign(rooms=5)) @ beta)
    )


def test_heating_multinomial_logit(tables):
    households = (
        tables.read("household_waves")
        .drop_duplicates()
        .dropna(subset=["depvar", "income", "agehed", "rooms"])
    )
    x = with_intercept(households[["income", "agehed", "rooms"]])
    alternatives, chosen = np.unique(households.depvar, return_inverse=True)
    result = tables.run(choices.heating_multinomial_logit)
    assert list(result.alternative) == list(np.repeat(alternatives[1:], 4))

    def log_lik(parameters):
        index = np.column_stack([np.zeros(len(x)), x @ parameters.reshape(-1, 4).T])
        return (
            index[np.arange(len(x)), chosen] - np.log(np.exp(index).sum(axis=1))
        ).sum()

    assert_maximum_likelihood(
        log_lik, result.estimate, result.log_lik[0], result.std_error
    )


def test_income_class_ordered_choice(tables):
    households = (
        tables.read("household_waves")
        .drop_duplicates()
        .dropna(subset=["income", "agehed", "rooms"])
    )
    cells = (
        households.groupby(["income", "agehed", "rooms"]).size().reset_index(name="n")
    )
    classes, class_idx = np.unique(cells.income.astype(int), return_inverse=True)
    results = dict(
        list(tables.run(choices.income_class_ordered_choice).groupby("link"))
    )
    for link, cdf in (("logit", logistic), ("probit", normal_cdf)):

        def log_lik(parameters, cdf=cdf):
            index = cells[["agehed", "rooms"]].to_numpy() @ parameters[:2]
            cutpoints = np.concatenate([[-np.inf], parameters[2:], [np.inf]])
            return cells.n.to_numpy() @ np.log(
                cdf(cutpoints[class_idx + 1] - index)
                - cdf(cutpoints[class_idx] - index)
            )

        result = results[link]
        assert list(result.term) == [
            "agehed",
            "rooms",
            *(f"cut_{c}" for c in classes[:-1]),
        ]
        assert_maximum_likelihood(
            log_lik, result.estimate, result.log_lik.iloc[0], result.std_error
        )


def test_plan_dynamic_logit(tables):
    waves = tables.read("household_waves").drop_duplicates().dropna(subset="unit_age")
    waves = waves.query("choice in (1, 2) and prev_choice in (1, 2)")
    result = tables.run(choices.plan_dynamic_logit)
    assert list(result.term) == ["intercept", "unit_age", "switch"]
    assert (result.n_obs[0], result.n_households[0]) == (
        len(waves),
        waves.household_id.nunique(),
    )
    assert_maximum_likelihood(
        dynamic_log_lik(waves, 0.95), result.estimate, result.log_lik[0]
    )


def test_minibatch_gradient_fit(tables):
    rows = (
        tables.read("policies")
        .query("tiv_2011 > 0 and tiv_2012 > 0")
        .dropna(subset=["county", "construction"])
    )
    growth = np.log(rows.tiv_2012 / rows.tiv_2011)
    result = tables.run(minibatch_gradient_fit)
    effects = result.set_index("term").estimate
    fitted = effects["intercept"] + sum(
        (name + "=" + rows[name]).map(effects) for name in ("county", "construction")
    )
    assert len(effects) == 1 + rows.county.nunique() + rows.construction.nunique()
    assert_allclose(
        result[["mse", "n_obs"]].iloc[0], [np.mean((growth - fitted) ** 2), len(rows)]
    )
    residuals = growth
    for name in ["county", "construction"] * 30:
        residuals = residuals - residuals.groupby(rows[name]).transform("mean")
    assert result.mse[0] <= 1.02 * np.mean(residuals**2)


def test_worker_latent_classes(tables):
    rows = load_workers_with_indicators(tables).dropna(
        subset=["married", "union_job", "age", "exper"]
    )
    binary = np.column_stack([rows.is_married, rows.union_job == 1])
    continuous = rows[["age", "exper"]].to_numpy()
    initial_probs = np.where(rows.age <= rows.age.mean(), 0.9, 0.1)
    posteriors = np.array([initial_probs, 1 - initial_probs])
    max_change = 1.0
    while max_change > 1e-12:
        expected, joint = [], []
        for weights in posteriors:
            rates = weights @ binary / weights.sum()
            means = weights @ continuous / weights.sum()
            sds = np.sqrt(weights @ (continuous - means) ** 2 / weights.sum())
            expected.append(
                [weights.mean(), *rates, means[0], sds[0], means[1], sds[1]]
            )
            densities = (
                np.where(binary, rates, 1 - rates)
                * normal_pdf((continuous - means) / sds)
                / sds
            )
            joint.append(weights.mean() * densities.prod(axis=1))
        posteriors, prev_posteriors = joint / np.sum(joint, axis=0), posteriors
        max_change = np.abs(posteriors - prev_posteriors).max()
    result = tables.run(work_and_family.worker_latent_classes)
    assert_allclose(result.drop(columns=["class_no", "n_obs"]), expected, rtol=1e-7)
