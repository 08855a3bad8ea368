WITH points AS (
    SELECT point_longitude AS x, point_latitude AS y, count(*) AS n FROM policies
    WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
), hexagons AS (
    SELECT * FROM (
        SELECT *, floor(x / 0.25)::BIGINT + unnest([-1, 0, 1, 2]) AS i
        FROM (SELECT *, floor(y / (0.25 * sqrt(3) / 2))::BIGINT + unnest([-1, 0, 1, 2]) AS j FROM points)
    )
    QUALIFY row_number() OVER (
        PARTITION BY x, y ORDER BY pow(x - 0.25 * (i + abs(j % 2) / 2), 2) + pow(y - j * 0.25 * sqrt(3) / 2, 2), j, i
    ) = 1
)
SELECT 'square' AS shape, floor(x / 0.25)::BIGINT AS cell_i, floor(y / 0.25)::BIGINT AS cell_j, sum(n)::BIGINT AS n_rows
FROM points GROUP BY ALL
UNION ALL
SELECT 'hex', i, j, sum(n)::BIGINT FROM hexagons GROUP BY ALL
