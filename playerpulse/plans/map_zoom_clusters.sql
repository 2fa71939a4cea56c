-- needs: user_coordinates
WITH scaled AS (
    SELECT zoom, latitude, longitude, (longitude + 180) / 360 AS across, (1 - asinh(tan(radians(latitude))) / pi()) / 2 AS down
    FROM user_coordinates, (SELECT CAST(unnest(range(19)) AS INTEGER) AS zoom)
)
SELECT zoom, CAST(greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * across))) AS BIGINT) AS tile_x,
    CAST(greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * down))) AS BIGINT) AS tile_y,
    count(*) AS users, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY zoom) AS share_pct, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM scaled GROUP BY 1, 2, 3
