SELECT fetch_id, kind, url, fetched_at, if(json_valid(body), body, NULL)::JSON AS answer
FROM downloads WHERE http_status = 200
