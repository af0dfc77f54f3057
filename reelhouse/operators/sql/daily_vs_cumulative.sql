, d AS (SELECT media_id, sum(load_count) AS dl, sum(play_count) AS dp FROM fact_media_daily GROUP BY 1),
l AS (SELECT media_id, load_count, play_count FROM fact_media_cumulative WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact_media_cumulative)),
e AS (SELECT media_id, sum(play_count) AS ep FROM fact_media_engagement GROUP BY 1)
SELECT m.media_id, m.title, CAST(coalesce(d.dl, 0) AS BIGINT) AS daily_loads, l.load_count AS cumulative_loads,
  CAST(coalesce(d.dp, 0) AS BIGINT) AS daily_plays, l.play_count AS cumulative_plays, CAST(coalesce(e.ep, 0) AS BIGINT) AS event_plays,
  CASE WHEN l.play_count <> 0 THEN (coalesce(d.dp, 0) - l.play_count) / l.play_count END AS play_gap
FROM dim_media m LEFT JOIN d USING (media_id) LEFT JOIN l USING (media_id) LEFT JOIN e USING (media_id)
