-- The newest snapshot of the teams.
SELECT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)
