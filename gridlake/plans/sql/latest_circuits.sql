-- The newest snapshot of the circuits.
SELECT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)
