, inc AS (SELECT DISTINCT visitor_key, media_id FROM tracked),
per_media AS (SELECT media_id, count(*) AS visitors FROM inc GROUP BY media_id)
SELECT a.media_id AS media_a, b.media_id AS media_b, count(*) AS shared_visitors,
  pa.visitors AS visitors_a, pb.visitors AS visitors_b
FROM inc a JOIN inc b ON a.visitor_key = b.visitor_key AND a.media_id < b.media_id
JOIN per_media pa ON pa.media_id = a.media_id JOIN per_media pb ON pb.media_id = b.media_id
GROUP BY ALL
