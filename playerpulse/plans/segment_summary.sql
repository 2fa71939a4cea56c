-- needs: modelling_set
WITH centres(cluster, cx, cy) AS (VALUES (0, 0.0, 0.0), (1, 3.0, 8.0), (2, 10.0, 30.0)),
numbered AS (SELECT row_number() OVER () AS rid, * FROM modelling_set),
d AS (
  SELECT n.*, c.cluster,
         row_number() OVER (PARTITION BY n.rid ORDER BY
           (n.buy_clicks_count - c.cx) * (n.buy_clicks_count - c.cx) + (n.ad_clicks_count - c.cy) * (n.ad_clicks_count - c.cy),
           c.cluster) AS rn
  FROM numbered n CROSS JOIN centres c
),
a AS (SELECT * FROM d WHERE rn = 1)
SELECT CAST(c.cluster AS INTEGER) AS cluster, count(a.rid) AS points, avg(a.buy_clicks_count) AS mean_buy,
       avg(a.ad_clicks_count) AS mean_ad, avg(a.game_clicks_count) AS mean_game, avg(a.hit_rate) AS mean_hit_rate,
       avg(a.price_sum) AS mean_price_sum, avg(a.total_clicks) AS mean_total_clicks,
       avg(CASE WHEN a.rid IS NULL THEN NULL WHEN a.ranking_class = 1 THEN 1.0 ELSE 0.0 END) AS share_class1
FROM centres c LEFT JOIN a ON a.cluster = c.cluster GROUP BY c.cluster
