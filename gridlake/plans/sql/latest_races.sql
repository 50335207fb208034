-- The newest snapshot of the calendar.
-- uses: timed_races
SELECT * FROM timed_races WHERE file_date = (SELECT max(file_date) FROM races)
