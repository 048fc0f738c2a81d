-- uses: latest_zscores
SELECT * EXCLUDE (first_day) FROM latest_zscores WHERE first_day = '2025-05-16'
