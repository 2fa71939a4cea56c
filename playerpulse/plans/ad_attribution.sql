WITH purchases AS (SELECT DISTINCT tx_id, user_id, buy_ts, price FROM buy_clicks),
clicks AS (SELECT DISTINCT * FROM ad_clicks)
SELECT b.tx_id, b.user_id, b.buy_ts, b.price, a.tx_id AS ad_tx_id, a.ad_id, a.ad_category,
    CAST(floor((epoch_us(b.buy_ts) - epoch_us(a.ad_ts)) / 1000000) AS BIGINT) AS seconds_since_ad
FROM purchases b LEFT JOIN clicks a ON a.user_id = b.user_id AND a.ad_ts <= b.buy_ts
QUALIFY row_number() OVER (PARTITION BY b.tx_id ORDER BY a.ad_ts DESC NULLS LAST, a.tx_id DESC) = 1
