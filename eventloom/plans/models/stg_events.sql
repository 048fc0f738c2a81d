-- uses: typed_events
SELECT * EXCLUDE (promo_id, utm_campaign) FROM typed_events
