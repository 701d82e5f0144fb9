-- Each poll once, with its outcome.
SELECT DISTINCT *,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN 'ok'
            ELSE 'bad_body' END AS outcome
FROM feed_polls
