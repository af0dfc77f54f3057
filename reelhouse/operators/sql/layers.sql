-- Silver and gold layers over the pull tables, as DuckDB common table
-- expressions.  Each query file below appends its own final SELECT.
ts_ok AS (SELECT 1),
silver_media AS (
  SELECT * FROM (
    SELECT hashed_id AS media_id, id AS source_numeric_id, name AS title,
      CASE WHEN contains(lower(name), 'youtube') THEN 'YouTube'
           WHEN contains(lower(name), 'facebook') THEN 'Facebook' ELSE 'Unknown' END AS channel,
      description, duration AS duration_seconds,
      CASE WHEN regexp_matches(created, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
           THEN try_cast(created AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at,
      CASE WHEN regexp_matches(updated, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
           THEN try_cast(updated AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS updated_at,
      project.id AS project_id, project.name AS project_name, share_link AS url, status, type, archived,
      try_cast(regexp_extract(file_path, 'ingest_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date
    FROM media_pulls)
  QUALIFY row_number() OVER (PARTITION BY media_id, ingest_date ORDER BY
    source_numeric_id DESC NULLS LAST, title DESC NULLS LAST, channel DESC NULLS LAST, description DESC NULLS LAST,
    duration_seconds DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, project_id DESC NULLS LAST,
    project_name DESC NULLS LAST, url DESC NULLS LAST, status DESC NULLS LAST, type DESC NULLS LAST, archived DESC NULLS LAST) = 1
),
silver_stats_daily AS (
  SELECT * FROM (
    SELECT regexp_extract(file_path, 'media_id=([^/]*)', 1) AS media_id,
      CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(date AS DATE) END AS date,
      load_count, play_count, hours_watched,
      try_cast(regexp_extract(file_path, 'ingest_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date
    FROM daily_stat_pulls)
  WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY media_id, date ORDER BY ingest_date DESC NULLS LAST,
    load_count DESC NULLS LAST, play_count DESC NULLS LAST, hours_watched DESC NULLS LAST) = 1
),
silver_stats_snapshot AS (
  SELECT * FROM (
    SELECT regexp_extract(file_path, 'media_id=([^/]*)', 1) AS media_id, load_count, play_count, play_rate,
      hours_watched, engagement, visitors AS visitor_count,
      try_cast(regexp_extract(file_path, 'ingest_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date
    FROM stats_pulls)
  QUALIFY row_number() OVER (PARTITION BY media_id, ingest_date ORDER BY load_count DESC NULLS LAST,
    play_count DESC NULLS LAST, play_rate DESC NULLS LAST, hours_watched DESC NULLS LAST,
    engagement DESC NULLS LAST, visitor_count DESC NULLS LAST) = 1
),
curve_records AS (
  SELECT regexp_extract(file_path, 'media_id=([^/]*)', 1) AS media_id,
    try_cast(regexp_extract(file_path, 'ingest_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date,
    engagement, engagement_data, rewatch_data
  FROM curve_pulls
  QUALIFY row_number() OVER (PARTITION BY media_id, ingest_date ORDER BY file_path DESC) = 1
),
silver_engagement_curve AS (
  SELECT media_id, ingest_date, CAST(position AS INTEGER) AS position, engagement AS overall_engagement,
    engagement_data[position + 1] AS engagement,
    CASE WHEN position < len(rewatch_data) THEN rewatch_data[position + 1] END AS rewatch
  FROM (SELECT *, unnest(CASE WHEN len(engagement_data) > 0 THEN range(len(engagement_data)) ELSE [NULL] END) AS position
        FROM curve_records)
),
silver_events AS (
  SELECT * FROM (
    SELECT event_key, media_id, visitor_key,
      CASE WHEN regexp_matches(received_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
           THEN try_cast(received_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS received_at,
      percent_viewed, ip AS ip_address, country, region, city, lat AS latitude, lon AS longitude,
      org AS organization, email, embed_url, media_url, media_name, conversion_type,
      user_agent_details.browser AS browser, user_agent_details.platform AS platform,
      user_agent_details.mobile AS is_mobile,
      try_cast(regexp_extract(file_path, 'ingest_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date
    FROM event_pulls WHERE event_key IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY ingest_date DESC NULLS LAST,
    media_id DESC NULLS LAST, visitor_key DESC NULLS LAST, received_at DESC NULLS LAST, percent_viewed DESC NULLS LAST,
    ip_address DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST, city DESC NULLS LAST,
    latitude DESC NULLS LAST, longitude DESC NULLS LAST, organization DESC NULLS LAST, email DESC NULLS LAST,
    embed_url DESC NULLS LAST, media_url DESC NULLS LAST, media_name DESC NULLS LAST, conversion_type DESC NULLS LAST,
    browser DESC NULLS LAST, platform DESC NULLS LAST, is_mobile DESC NULLS LAST) = 1
),
silver_visitors AS (
  SELECT * FROM (
    SELECT visitor_key,
      CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
           THEN try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at,
      CASE WHEN regexp_matches(last_active_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
           THEN try_cast(last_active_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS last_active_at,
      load_count, play_count, identifying_event_key, last_event_key,
      visitor_identity.name AS name, visitor_identity.email AS email, visitor_identity.org AS organization,
      user_agent_details.browser AS browser, user_agent_details.platform AS platform,
      try_cast(regexp_extract(file_path, 'ingest_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingest_date
    FROM visitor_pulls WHERE visitor_key IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY visitor_key ORDER BY ingest_date DESC NULLS LAST, last_active_at DESC NULLS LAST,
    created_at DESC NULLS LAST, load_count DESC NULLS LAST, play_count DESC NULLS LAST,
    identifying_event_key DESC NULLS LAST, last_event_key DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
    organization DESC NULLS LAST, browser DESC NULLS LAST, platform DESC NULLS LAST) = 1
),
tracked AS (
  SELECT * FROM silver_events
  WHERE visitor_key IS NOT NULL AND media_id IN (SELECT media_id FROM silver_media WHERE media_id IS NOT NULL)
),
dim_media AS (
  SELECT media_id, source_numeric_id, title, url, channel, created_at, updated_at, duration_seconds, project_id,
    project_name, status, ingest_date AS as_of_date
  FROM silver_media QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY ingest_date DESC) = 1
),
daily_audience AS (
  SELECT media_id, CAST(received_at AS DATE) AS date, count(DISTINCT visitor_key) AS unique_visitors,
    count(*) AS event_count
  FROM tracked WHERE received_at IS NOT NULL GROUP BY ALL
),
fact_media_daily AS (
  SELECT d.media_id, CAST(strftime(d.date, '%Y%m%d') AS INTEGER) AS date_key, d.date, d.load_count, d.play_count,
    CASE WHEN d.load_count > 0 THEN d.play_count / d.load_count END AS play_rate, d.hours_watched,
    coalesce(a.unique_visitors, 0) AS unique_visitors, coalesce(a.event_count, 0) AS event_count
  FROM silver_stats_daily d LEFT JOIN daily_audience a ON a.media_id = d.media_id AND a.date = d.date
),
fact_media_engagement AS (
  SELECT g.media_id, g.visitor_id, CAST(strftime(g.date, '%Y%m%d') AS INTEGER) AS date_key, g.date, g.play_count,
    f.play_rate, g.watched_percent, g.max_watched_percent, g.total_watch_time_seconds, g.first_play_at, g.last_play_at
  FROM (
    SELECT t.media_id, t.visitor_key AS visitor_id, CAST(t.received_at AS DATE) AS date, count(*) AS play_count,
      avg(t.percent_viewed * 100) AS watched_percent, max(t.percent_viewed * 100) AS max_watched_percent,
      sum(t.percent_viewed * m.duration_seconds) AS total_watch_time_seconds,
      min(t.received_at) AS first_play_at, max(t.received_at) AS last_play_at
    FROM tracked t LEFT JOIN dim_media m ON m.media_id = t.media_id GROUP BY ALL) g
  LEFT JOIN fact_media_daily f ON f.media_id = g.media_id AND f.date = g.date
),
last_event AS (
  SELECT visitor_key, event_key, ip_address, country, region, city, browser, platform, is_mobile FROM tracked
  QUALIFY row_number() OVER (PARTITION BY visitor_key ORDER BY received_at DESC NULLS LAST, event_key DESC) = 1
),
activity AS (
  SELECT visitor_key, min(received_at) AS first_seen_at, max(received_at) AS last_seen_at,
    count(*) AS tracked_event_count, count(DISTINCT media_id) AS tracked_media_count
  FROM tracked GROUP BY visitor_key
),
dim_visitor AS (
  SELECT a.visitor_key AS visitor_id, l.ip_address, l.country, l.region, l.city,
    coalesce(p.created_at, a.first_seen_at) AS first_seen_at, coalesce(p.last_active_at, a.last_seen_at) AS last_active_at,
    p.load_count AS total_loads, p.play_count AS total_plays, a.tracked_event_count, a.tracked_media_count,
    l.browser, l.platform, l.is_mobile
  FROM activity a JOIN last_event l USING (visitor_key) LEFT JOIN silver_visitors p USING (visitor_key)
),
fact_media_cumulative AS (
  SELECT media_id, ingest_date AS snapshot_date, load_count, play_count, play_rate, hours_watched, engagement, visitor_count
  FROM silver_stats_snapshot
),
fact_engagement_curve AS (
  SELECT media_id, ingest_date AS snapshot_date, position, engagement, rewatch, overall_engagement
  FROM silver_engagement_curve
),
calendar AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
    CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
    CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
    CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year, dayofweek(d) IN (0, 6) AS is_weekend
  FROM range(DATE '2024-01-01', DATE '2028-01-01', INTERVAL 1 DAY) t(d)
)
