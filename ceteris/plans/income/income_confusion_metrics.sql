SELECT *, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy, tp / nullif(tp + fn, 0) AS recall,
       tn / nullif(tn + fp, 0) AS specificity, tp / nullif(tp + fp, 0) AS precision_rate,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (
    SELECT count(*) FILTER (label = 1 AND predicted = 1) AS tp, count(*) FILTER (label = 0 AND predicted = 1) AS fp,
           count(*) FILTER (label = 1 AND predicted = 0) AS fn, count(*) FILTER (label = 0 AND predicted = 0) AS tn,
           count(*) - count(predicted) AS n_unscored
    FROM {{income_naive_bayes}}
)
