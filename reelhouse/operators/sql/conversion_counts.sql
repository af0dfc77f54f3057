, t AS (SELECT media_id, count(*) AS n FROM tracked GROUP BY 1)
SELECT c.media_id, c.conversion_type, count(*) AS events, count(DISTINCT c.visitor_key) AS visitors, count(*) / any_value(t.n) AS share
FROM tracked c JOIN t USING (media_id) WHERE c.conversion_type IS NOT NULL GROUP BY c.media_id, c.conversion_type
