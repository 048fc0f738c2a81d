-- uses: verdicts
SELECT COLUMNS('orders|aov|guardrail') FROM verdicts WHERE scope = 'all'
