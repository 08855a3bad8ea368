SELECT fetch_id, kind, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM downloads WHERE http_status = 200)
