-- uses: raw_vs_exposure
SELECT day, raw_events FROM raw_vs_exposure WHERE raw_events > 0
