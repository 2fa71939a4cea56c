WITH clicks AS (SELECT DISTINCT ON (tx_id) * FROM ad_clicks WHERE ad_id IS NOT NULL),
buys AS (SELECT DISTINCT ON (tx_id) * FROM buy_clicks),
pairs AS (
    SELECT ad_id, c.tx_id AS click, b.tx_id AS purchase, price
    FROM clicks c JOIN buys b ON b.user_id = c.user_id AND buy_ts >= ad_ts AND buy_ts <= ad_ts + INTERVAL 24 HOUR
), converted AS (SELECT ad_id, count(DISTINCT click) AS converted_clicks FROM pairs GROUP BY ad_id),
followed AS (SELECT ad_id, count(*) AS purchases, coalesce(sum(price), 0.0) AS revenue FROM (SELECT DISTINCT ad_id, purchase, price FROM pairs) GROUP BY ad_id)
SELECT ad_id, count(*) AS clicks, coalesce(any_value(converted_clicks), 0) AS converted_clicks,
    coalesce(any_value(converted_clicks), 0) / count(*) AS conversion_rate, coalesce(any_value(purchases), 0) AS purchases, coalesce(any_value(revenue), 0.0) AS revenue
FROM clicks LEFT JOIN converted USING (ad_id) LEFT JOIN followed USING (ad_id) GROUP BY ad_id
