-- One row per event and top-level key, with the key's last value as text and as either number.
-- uses: payload_objects
SELECT
    *,
    CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         THEN try_cast(trim(text) AS DECIMAL(18, 6)) END AS amount,
    CASE WHEN regexp_full_match(text, ' *[+-]?\d+ *')
         THEN try_cast(trim(text) AS INTEGER) END AS whole
FROM (
    SELECT e.event_id, e.event_name, e.event_ts, j.key, j.type, nullif(j.value ->> '$', '') AS text
    FROM payload_objects AS e, json_each(e.properties) AS j
    QUALIFY row_number() OVER (PARTITION BY e.event_id, j.key ORDER BY j.id DESC) = 1
)
