-- uses: verdicts
SELECT * EXCLUDE (scope, experiment_key) FROM verdicts WHERE scope = 'all'
