, d AS (SELECT event_key, min(try_cast(regexp_extract(file_path, 'ingest_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE)) AS first_ingest,
  count(DISTINCT regexp_extract(file_path, 'ingest_date=(\d{4}-\d{2}-\d{2})', 1)) AS n FROM event_pulls WHERE event_key IS NOT NULL GROUP BY 1)
SELECT CAST(d.first_ingest - CAST(s.received_at AS DATE) AS INTEGER) AS delay_days, count(*) AS events, count(*) FILTER (WHERE n >= 2) AS redelivered
FROM d JOIN silver_events s USING (event_key) WHERE s.received_at IS NOT NULL GROUP BY 1
