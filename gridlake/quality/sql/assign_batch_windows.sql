-- The week, from Sunday 22:00 to Sunday 22:00, in which each race starts.
-- uses: latest_races
SELECT raceId AS race_id, race_timestamp,
       date_trunc('week', race_timestamp + INTERVAL 2 HOURS) - INTERVAL 2 HOURS AS window_start,
       window_start + INTERVAL 7 DAYS AS window_end,
       window_end::DATE::VARCHAR AS batch_date
FROM latest_races
