WITH scored AS (
    SELECT label, round(probability, 6) AS score FROM {{income_naive_bayes}} WHERE probability IS NOT NULL
), points AS (
    SELECT cutoff, count(*) FILTER (label = 1) AS tp, count(*) FILTER (label = 0) AS fp
    FROM (SELECT DISTINCT score AS cutoff FROM scored) JOIN scored ON score >= cutoff
    GROUP BY cutoff
)
SELECT row_number() OVER (ORDER BY cutoff DESC) AS point_no, cutoff, tp, fp,
       tp / nullif(max(tp) OVER (), 0) AS recall, fp / nullif(max(fp) OVER (), 0) AS false_positive_rate,
       tp / (tp + fp) AS precision_rate, 2 * tp / (tp + fp + max(tp) OVER ()) AS f1,
       (SELECT avg((sign(high.score - low.score) + 1) / 2) FROM scored high, scored low
        WHERE high.label = 1 AND low.label = 0) AS auc
FROM points
