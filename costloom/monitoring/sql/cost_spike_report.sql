-- uses: graded_spikes
SELECT * EXCLUDE (cost_date) FROM graded_spikes WHERE cost_date IS NULL
