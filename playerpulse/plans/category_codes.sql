-- needs: user_profile
WITH v AS (
  SELECT DISTINCT 'platform_type' AS column_name, coalesce(platform_type, 'No Platform') AS value FROM user_profile
  UNION ALL
  SELECT DISTINCT 'country', coalesce(country, 'No Country') FROM user_profile
)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM v
