-- uses: kpi_history
SELECT * FROM kpi_history WHERE day >= '2025-06-27'
