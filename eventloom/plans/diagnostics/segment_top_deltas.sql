-- uses: checkout_starters, user_segments
WITH rates AS (
    SELECT day, dimension, segment, count(*) AS starters, avg(converted::INTEGER) AS rate
    FROM checkout_starters
    JOIN user_segments USING (user_id)
    GROUP BY ALL
)
SELECT
    t.day,
    row_number() OVER (
        PARTITION BY t.day
        ORDER BY round(abs(100 * (t.rate - y.rate)), 9) DESC, t.dimension, t.segment
    )::INTEGER AS rank,
    t.dimension,
    t.segment,
    t.starters,
    y.starters AS prev_starters,
    t.rate,
    y.rate AS prev_rate,
    100 * (t.rate - y.rate) AS delta_pp
FROM rates AS t
JOIN rates AS y ON y.dimension = t.dimension AND y.segment = t.segment AND y.day = t.day - 1
QUALIFY rank <= 2
