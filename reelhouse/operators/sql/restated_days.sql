, typed AS (
  SELECT regexp_extract(file_path, 'media_id=([^/]*)', 1) AS media_id,
    CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(date AS DATE) END AS date,
    load_count, play_count, hours_watched,
    try_cast(regexp_extract(file_path, 'ingest_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date
  FROM daily_stat_pulls),
ok AS (SELECT * FROM typed WHERE date IS NOT NULL),
win AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY media_id, date, ingest_date
  ORDER BY load_count DESC NULLS LAST, play_count DESC NULLS LAST, hours_watched DESC NULLS LAST) = 1),
g AS (SELECT media_id, date, count(*) AS deliveries, min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date,
  arg_min_null(load_count, ingest_date) AS first_load_count, arg_max_null(load_count, ingest_date) AS last_load_count FROM win GROUP BY ALL),
ch AS (SELECT media_id, date, count(*) > 1 AS changed FROM (SELECT DISTINCT media_id, date, load_count, play_count, hours_watched FROM ok) GROUP BY ALL)
SELECT g.*, ch.changed FROM g JOIN ch USING (media_id, date) WHERE deliveries >= 2
