-- uses: verdicts
SELECT COLUMNS('_(n|x|rate)$|uplift$|^ci_') FROM verdicts WHERE scope = 'all'
