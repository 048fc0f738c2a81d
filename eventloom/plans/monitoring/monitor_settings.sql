-- The two monitoring runs.
SELECT *
FROM (
    VALUES ('default', TIMESTAMP '2025-06-29 20:30:00', DATE '2025-05-16', 200, 3.0, 4.0),
           ('sensitive', TIMESTAMP '2025-07-02 20:30:00', DATE '2025-05-19', 10, 0.5, 2.0)
) AS settings (run_name, as_of, first_day, min_starters, z_threshold, high_z)
