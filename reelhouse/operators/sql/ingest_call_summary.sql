SELECT run_date, endpoint, media_id, count(*) AS calls, CAST(sum(records) AS BIGINT) AS records,
  count(*) FILTER (WHERE status IS NULL OR status <> 200) AS errors, CAST(sum(attempts - 1) AS BIGINT) AS retries, sum(seconds) AS seconds
FROM fetch_calls GROUP BY ALL
