SELECT fetch_id, url, status_code, outcome,
       CASE WHEN outcome = 'loaded' THEN CAST(json_array_length(body) AS BIGINT) ELSE 0 END AS object_count
FROM feed_outcomes
