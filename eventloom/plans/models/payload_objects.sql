-- The stored events whose payload is one strict JSON object. DuckDB would also take trailing
-- commas, NaN and Infinity, which are looked for outside the strings.
-- uses: stored_events
SELECT *
FROM stored_events
WHERE json_valid(properties)
  AND regexp_matches(properties, '^\s*\{')
  AND NOT regexp_matches(
      regexp_replace(properties, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
