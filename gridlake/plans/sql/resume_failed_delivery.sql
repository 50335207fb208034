-- Stops and restarts must not change the totals.
-- uses: final_totals
SELECT * FROM final_totals
