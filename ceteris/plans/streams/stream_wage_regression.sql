WITH moments AS (
    SELECT gender, count(*) AS n, avg(hgc) AS ma, avg(exper) AS mb, avg(logwage) AS my,
           var_pop(hgc) AS aa, var_pop(exper) AS bb, var_pop(logwage) AS yy,
           covar_pop(hgc, exper) AS ab, covar_pop(hgc, logwage) AS ay, covar_pop(exper, logwage) AS yb,
           aa * bb - ab * ab AS det
    FROM workers WHERE gender IS NOT NULL AND logwage + hgc + exper IS NOT NULL
    GROUP BY gender HAVING n >= 4 AND det > 1e-12 * aa * bb
), fits AS (
    SELECT *, (bb * ay - ab * yb) / det AS a, (aa * yb - ab * ay) / det AS b, (yy - a * ay - b * yb) / (n - 3) AS noise
    FROM moments
)
SELECT gender, unnest(['intercept', 'hgc', 'exper']) AS term, unnest([my - a * ma - b * mb, a, b]) AS estimate,
       sqrt(noise * unnest([1 + (ma * ma * bb - 2 * ma * mb * ab + mb * mb * aa) / det, bb / det, aa / det]))
           AS std_error,
       n AS n_obs
FROM fits
