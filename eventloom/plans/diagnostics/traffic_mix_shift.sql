-- uses: checkout_starters, user_segments
SELECT
    *,
    50 * (share_after - share_before)
        * (coalesce(rate_before, rate_after) + coalesce(rate_after, rate_before)) AS mix_effect_pp,
    50 * coalesce(rate_after - rate_before, 0) * (share_before + share_after) AS rate_effect_pp
FROM (
    SELECT
        dimension,
        segment,
        count(earlier) / nullif(sum(count(earlier)) OVER (PARTITION BY dimension), 0)
            AS share_before,
        count(later) / nullif(sum(count(later)) OVER (PARTITION BY dimension), 0)
            AS share_after,
        avg(earlier) AS rate_before,
        avg(later) AS rate_after
    FROM (
        SELECT
            user_id,
            CASE WHEN day <= '2025-06-21' THEN converted::INTEGER END AS earlier,
            CASE WHEN day >= '2025-06-22' THEN converted::INTEGER END AS later
        FROM checkout_starters
        WHERE day BETWEEN '2025-06-15' AND '2025-06-28'
    )
    JOIN user_segments USING (user_id)
    GROUP BY dimension, segment
)
WHERE share_before + share_after IS NOT NULL
