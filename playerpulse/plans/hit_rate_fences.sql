-- needs: modelling_active
WITH q AS (
  SELECT count(*) AS rows, quantile_cont(hit_rate, 0.25) AS q1, quantile_cont(hit_rate, 0.75) AS q3
  FROM modelling_active
),
f AS (SELECT rows, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT rows, q1, q3, lower_fence, upper_fence,
       (SELECT count(*) FROM modelling_active a WHERE a.hit_rate < f.lower_fence OR a.hit_rate > f.upper_fence) AS outliers
FROM f
