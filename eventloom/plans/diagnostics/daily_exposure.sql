-- uses: raw_vs_exposure
SELECT day, exposed FROM raw_vs_exposure
