-- needs: user_profile
SELECT count(hit_rate) AS rated_players, avg(hit_rate) AS derived_threshold, 0.110162 AS fixed_threshold,
       count(*) FILTER (WHERE hit_rate > 0.110162) AS above_fixed,
       count(*) FILTER (WHERE hit_rate > (SELECT avg(hit_rate) FROM user_profile)) AS above_derived
FROM user_profile
