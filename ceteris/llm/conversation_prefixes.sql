WITH digested AS (
    SELECT *, sha256(concat_ws(':', strlen(text), strlen(role), role, text)) AS digest
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    WHERE conv_id IS NOT NULL
),
prefixes AS (
    SELECT conv_id, row_number() OVER so_far AS depth, string_agg(digest, '') OVER so_far AS node, strlen(text) AS size
    FROM digested
    WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, digest ROWS UNBOUNDED PRECEDING)
    UNION ALL
    SELECT DISTINCT conv_id, 0, '', 0 FROM digested
),
members AS (
    SELECT *, lead(node) OVER (PARTITION BY conv_id ORDER BY depth) AS child,
           min(conv_id) OVER (PARTITION BY node) AS first_id
    FROM prefixes
),
-- A turn is saved for every member but the first, and a leaf is counted by its first member alone.
credited AS (
    SELECT *, if(conv_id = first_id, 0, size) AS saved,
           (conv_id = first_id AND count(child) OVER (PARTITION BY node) = 0)::INT AS leaf
    FROM members
),
below AS (
    SELECT *, sum(saved) OVER upwards AS saved_below, sum(leaf) OVER upwards AS leaves_below,
           lead(first_id) OVER upwards AS parent_id
    FROM credited
    WINDOW upwards AS (PARTITION BY conv_id ORDER BY depth DESC)
)
SELECT min(conv_id) AS conv_id, depth, min(parent_id) AS parent_conv_id, count(*) AS n_convs,
       count(DISTINCT child) AS n_children, sum(leaves_below)::BIGINT AS n_leaves, sum(saved_below)::BIGINT AS saved_tokens,
       sha256(coalesce(string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (child IS NULL), '')) AS ends_sha256
FROM below
GROUP BY node, depth
