WITH payloads AS (
  SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
  FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       -- Five hexadecimal digits make four base32 digits.
       array_to_string(list_transform(range(32), lambda n: substr(
         'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
         1 + ((('0x' || substr(sha1(payload), 1 + 5 * (n // 4), 5))::BIGINT >> (15 - 5 * (n % 4))) & 31), 1
       )), '') AS payload_digest,
       CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM payloads
