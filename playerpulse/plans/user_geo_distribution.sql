-- needs: user_coordinates
SELECT country, latitude, longitude, count(*) AS users, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM user_coordinates GROUP BY country, latitude, longitude
