-- needs: user_profile, modelling_set
WITH stages AS (
  SELECT 'profile' AS stage, user_id, hit_rate FROM user_profile WHERE hit_rate IS NOT NULL
  UNION ALL
  SELECT 'modelling', user_id, hit_rate FROM modelling_set
),
q AS (
  SELECT stage, quantile_cont(hit_rate, 0.25) AS q1, quantile_cont(hit_rate, 0.75) AS q3 FROM stages GROUP BY stage
),
f AS (SELECT stage, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT s.stage, s.user_id, s.hit_rate, f.lower_fence, f.upper_fence
FROM stages s JOIN f USING (stage)
WHERE s.hit_rate < f.lower_fence OR s.hit_rate > f.upper_fence
