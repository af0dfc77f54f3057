, binned AS (
  SELECT media_id, CAST((greatest(ceil(least(greatest(max_watched_percent, 0), 100) / 10), 1) - 1) * 10 AS INTEGER) AS bin_start
  FROM fact_media_engagement WHERE max_watched_percent IS NOT NULL),
grid AS (SELECT media_id, CAST(b AS INTEGER) AS bin_start FROM dim_media, range(0, 100, 10) t(b))
SELECT g.media_id, CAST(g.bin_start AS VARCHAR) || '-' || CAST(g.bin_start + 10 AS VARCHAR) AS bin, g.bin_start,
  (SELECT count(*) FROM binned x WHERE x.media_id = g.media_id AND x.bin_start = g.bin_start) AS visitor_days
FROM grid g
