-- The newest snapshot of the drivers.
-- uses: named_drivers
SELECT * FROM named_drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
