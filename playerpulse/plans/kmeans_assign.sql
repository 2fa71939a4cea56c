-- needs: modelling_set
WITH centres(cluster, cx, cy) AS (VALUES (0, 0.0, 0.0), (1, 3.0, 8.0), (2, 10.0, 30.0)),
numbered AS (SELECT row_number() OVER () AS rid, * FROM modelling_set),
d AS (
  SELECT n.rid, n.user_id, c.cluster,
         (n.buy_clicks_count - c.cx) * (n.buy_clicks_count - c.cx) + (n.ad_clicks_count - c.cy) * (n.ad_clicks_count - c.cy) AS d2
  FROM numbered n CROSS JOIN centres c
)
SELECT user_id, CAST(cluster AS INTEGER) AS cluster, sqrt(d2) AS distance FROM (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d2, cluster) AS rn FROM d
) WHERE rn = 1
