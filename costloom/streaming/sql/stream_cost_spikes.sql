-- uses: graded_spikes
SELECT * FROM graded_spikes WHERE cost_date IS NOT NULL
