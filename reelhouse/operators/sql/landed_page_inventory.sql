, p AS (SELECT file_path FROM media_pulls UNION ALL SELECT file_path FROM stats_pulls UNION ALL SELECT file_path FROM daily_stat_pulls
  UNION ALL SELECT file_path FROM curve_pulls UNION ALL SELECT file_path FROM event_pulls UNION ALL SELECT file_path FROM visitor_pulls)
SELECT file_path, split_part(file_path, '/', 1) AS feed,
  CAST(regexp_extract(file_path, 'ingest_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date,
  CASE WHEN contains(file_path, 'media_id=') THEN regexp_extract(file_path, 'media_id=([^/]*)', 1) END AS media_id,
  CAST(regexp_extract(file_path, 'page_(\d+)\.json', 1) AS INTEGER) AS page, count(*) AS records
FROM p GROUP BY file_path
