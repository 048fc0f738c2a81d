-- uses: verdicts
SELECT * EXCLUDE (scope) FROM verdicts WHERE experiment_key <> ''
