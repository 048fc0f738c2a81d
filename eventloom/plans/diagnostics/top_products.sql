-- uses: typed_events
WITH categories AS (
    SELECT product_id, category
    FROM typed_events
    WHERE event_name = 'product_view' AND category IS NOT NULL
    GROUP BY product_id, category
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1
),
products AS (
    SELECT
        coalesce(c.category, 'unknown') AS category,
        product_id,
        count(DISTINCT user_id) FILTER (event_name = 'product_view') AS viewers,
        count(DISTINCT user_id) FILTER (event_name = 'add_to_cart') AS cart_users,
        coalesce(
            sum(price::DECIMAL(28, 6) * quantity) FILTER (event_name = 'add_to_cart'), 0
        )::DECIMAL(28, 6) AS cart_value
    FROM typed_events
    LEFT JOIN categories AS c USING (product_id)
    WHERE event_name IN ('product_view', 'add_to_cart') AND product_id IS NOT NULL
    GROUP BY c.category, product_id
)
SELECT
    category,
    row_number() OVER (
        PARTITION BY category ORDER BY cart_users DESC, viewers DESC, product_id
    )::INTEGER AS rank,
    * EXCLUDE (category)
FROM products
QUALIFY rank <= 10
