-- needs: user_coordinates
SELECT CAST(floor(latitude / 10.0) AS BIGINT) AS cell_lat, CAST(floor(longitude / 10.0) AS BIGINT) AS cell_lon,
       count(*) AS users, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM user_coordinates GROUP BY 1, 2
