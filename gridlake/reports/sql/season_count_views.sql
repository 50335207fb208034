-- The mart's rows of 2020, once for each kind of view.
-- uses: stored_race_results
SELECT unnest(['session', 'global']) AS view_scope,
       (SELECT count(*) FROM stored_race_results WHERE race_year = 2020) AS row_count
