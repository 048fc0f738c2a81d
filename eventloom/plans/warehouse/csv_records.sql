-- The waiting CSV lines other than headers, split into cells, with the rules each breaks by itself.
WITH split AS (
    SELECT
        file_id,
        line_no,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"\r\n]|"")*"|[^",\r\n]*),){8}')
        THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda cell: CASE WHEN cell LIKE '"%'
                THEN replace(regexp_extract(cell, '^"(.*)"$', 1), '""', '"')
                ELSE nullif(cell, '') END
        ) END AS cells
    FROM csv_lines
    WHERE line_no <> 1
),
typed AS (
    SELECT
        *,
        regexp_extract(
            cells[2],
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
            ['wall_clock', 'sign', 'hours', 'minutes']
        ) AS parts,
        try_cast(parts['wall_clock'] AS TIMESTAMP)
            - to_hours((parts['sign'] || '0' || parts['hours'])::BIGINT)
            - to_minutes((parts['sign'] || '0' || parts['minutes'])::BIGINT) AS event_ts,
        regexp_full_match(cells[1], '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
            AS has_uuid
    FROM split
)
SELECT
    file_id, line_no, has_uuid,
    cells[1] AS event_id, event_ts, cells[3] AS user_id, cells[4] AS session_id,
    cells[5] AS event_name, cells[6] AS properties, cells[7] AS experiment_key, cells[8] AS variant,
    CASE WHEN cells IS NULL THEN ['bad_record'] ELSE list_distinct([
        CASE WHEN cells[1] IS NULL THEN 'missing_event_id' WHEN NOT has_uuid THEN 'bad_uuid' END,
        CASE WHEN cells[2] IS NULL THEN 'missing_event_ts'
             WHEN event_ts IS NULL OR cells[2] LIKE '0000%' THEN 'bad_timestamp' END,
        CASE WHEN cells[3] IS NULL THEN 'missing_user_id' END,
        CASE WHEN cells[4] IS NULL THEN 'missing_session_id' END,
        CASE WHEN cells[5] IS NULL THEN 'missing_event_name' END,
        CASE WHEN cells[6] IS NULL THEN 'missing_properties'
             WHEN NOT json_valid(cells[6]) OR regexp_matches(
                 regexp_replace(cells[6], '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
             THEN 'bad_json' END
    ]) END AS rules
FROM typed
