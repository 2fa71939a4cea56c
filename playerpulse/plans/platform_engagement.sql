-- needs: user_profile
SELECT platform_type, count(*) AS profiles, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
       avg(hit_rate) AS mean_hit_rate, avg(total_clicks) AS mean_total_clicks,
       avg(CASE WHEN ranking_class = 1 THEN 1.0 ELSE 0.0 END) AS share_class1
FROM user_profile WHERE platform_type IS NOT NULL GROUP BY platform_type
