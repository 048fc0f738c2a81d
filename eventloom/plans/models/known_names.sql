-- The seven event names.
SELECT unnest([
    'app_open', 'signup_started', 'signup_completed', 'product_view', 'add_to_cart',
    'checkout_started', 'purchase_completed'
]) AS event_name
