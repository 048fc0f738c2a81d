"""Constants for the event names, variants and segments used in the shop's tracking."""

APP_OPEN = "app_open"
SIGNUP_STARTED = "signup_started"
SIGNUP_COMPLETED = "signup_completed"
PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"
CHECKOUT_STARTED = "checkout_started"
PURCHASE_COMPLETED = "purchase_completed"

# All expected event names, in funnel order.
EVENT_NAMES = (
    APP_OPEN,
    SIGNUP_STARTED,
    SIGNUP_COMPLETED,
    PRODUCT_VIEW,
    ADD_TO_CART,
    CHECKOUT_STARTED,
    PURCHASE_COMPLETED,
)

CONTROL = "control"
TREATMENT = "treatment"
VARIANTS = (CONTROL, TREATMENT)

# Reports use this label where an event has no variant or a user has no segment.
UNKNOWN = "unknown"

# The event properties that identify a user's channel, device and country.
SEGMENT_DIMENSIONS = ("referrer", "platform", "country")

# Results of a data quality check or monitor.
PASS = "PASS"
FAIL = "FAIL"

# Run statuses of the daily job. A run that crashed stays RUNNING.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
