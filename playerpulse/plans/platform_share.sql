-- needs: user_profile
SELECT platform_type, count(*) AS profiles, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM user_profile WHERE platform_type IS NOT NULL GROUP BY platform_type
