-- uses: typed_events, order_events
WITH touched AS (
    SELECT o.event_id, o.order_id, o.revenue, o.promo_id AS tag, t.utm_campaign,
           timezone('UTC', t.event_ts) AS touched_at
    FROM order_events AS o
    LEFT JOIN (FROM typed_events WHERE event_name = 'app_open' AND utm_campaign IS NOT NULL) AS t
        ON t.user_id = o.user_id AND t.event_ts BETWEEN o.event_ts - INTERVAL 7 DAY AND o.event_ts
    QUALIFY row_number() OVER (
        PARTITION BY o.event_id ORDER BY t.event_ts DESC, t.event_id DESC
    ) = 1
)
SELECT
    t.event_id,
    t.order_id,
    t.revenue,
    t.utm_campaign,
    coalesce(t.tag, m.promo_id) AS promo_id,
    CASE WHEN t.tag IS NOT NULL THEN 'tag'
         WHEN m.promo_id IS NOT NULL THEN 'campaign'
         ELSE 'none' END AS attributed_by
FROM touched AS t
LEFT JOIN campaign_map AS m
    ON m.utm_campaign = t.utm_campaign
    AND m.valid_from <= t.touched_at
    AND coalesce(m.valid_to, 'infinity') > t.touched_at
QUALIFY row_number() OVER (
    PARTITION BY t.event_id ORDER BY m.valid_from DESC, m.mapping_id DESC
) = 1
