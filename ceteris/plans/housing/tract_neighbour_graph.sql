WITH scores AS (
    SELECT tract_id, [
        coalesce((age - avg(age) OVER ()) / nullif(stddev_samp(age) OVER (), 0), 0),
        coalesce((dis - avg(dis) OVER ()) / nullif(stddev_samp(dis) OVER (), 0), 0),
        coalesce((nox - avg(nox) OVER ()) / nullif(stddev_samp(nox) OVER (), 0), 0),
        coalesce((rm - avg(rm) OVER ()) / nullif(stddev_samp(rm) OVER (), 0), 0)
    ] AS z
    FROM tracts WHERE age + dis + nox + rm IS NOT NULL
)
SELECT t.tract_id, n.*
FROM scores t
JOIN LATERAL (
    SELECT (row_number() OVER (ORDER BY round(list_distance(o.z, t.z), 9), o.tract_id))::INT AS place,
           o.tract_id AS neighbour_id, list_distance(o.z, t.z) AS distance
    FROM scores o WHERE o.tract_id <> t.tract_id
) n ON n.place <= 5
