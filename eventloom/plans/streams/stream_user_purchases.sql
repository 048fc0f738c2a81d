-- uses: fct_user_purchases, fct_user_purchases_over_merged_events
SELECT new.*, new.orders_count - coalesce(old.orders_count, 0) AS streamed_orders
FROM fct_user_purchases_over_merged_events AS new
LEFT JOIN fct_user_purchases AS old USING (user_id)
