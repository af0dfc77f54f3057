, media AS (SELECT DISTINCT hashed_id AS media_id FROM media_pulls WHERE hashed_id IS NOT NULL),
wanted AS (SELECT f.feed, m.media_id FROM media m, (VALUES ('by_date'), ('events')) f(feed)
  UNION ALL SELECT 'visitors', NULL),
marks AS (SELECT DISTINCT ON (feed, media_id) feed, media_id,
  coalesce(CASE WHEN regexp_matches(watermark, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_cast(watermark AS DATE) AS TIMESTAMP) END,
    CASE WHEN regexp_matches(watermark, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
      THEN try_cast(watermark AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS watermark FROM feed_marks)
SELECT w.feed, w.media_id, k.watermark FROM wanted w LEFT JOIN marks k ON k.feed = w.feed AND k.media_id IS NOT DISTINCT FROM w.media_id
