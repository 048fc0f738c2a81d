-- uses: activation_daily
SELECT * FROM activation_daily
