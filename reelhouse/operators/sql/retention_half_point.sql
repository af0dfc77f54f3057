, pts AS (
  SELECT media_id, snapshot_date, position, engagement,
    position / greatest(count(*) OVER (PARTITION BY media_id) - 1, 1) * 100 AS x_percent
  FROM fact_engagement_curve WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact_engagement_curve)),
st AS (SELECT media_id, arg_min_null(engagement, position) AS s FROM pts WHERE position IS NOT NULL GROUP BY 1),
agg AS (
  SELECT p.media_id, any_value(p.snapshot_date) AS snapshot_date, any_value(st.s) AS start_engagement,
    min(p.position) FILTER (WHERE p.engagement < st.s * 0.5) AS half_position,
    min(p.x_percent) FILTER (WHERE p.engagement < st.s * 0.5) AS half_x_percent
  FROM pts p JOIN st USING (media_id) WHERE p.position IS NOT NULL GROUP BY p.media_id)
SELECT a.media_id, m.title, a.snapshot_date, a.start_engagement, CAST(a.half_position AS INTEGER) AS half_position, a.half_x_percent
FROM agg a LEFT JOIN dim_media m ON m.media_id = a.media_id
