-- Every snapshot of the drivers, with the name as one text.
SELECT d.*, d.name.forename || ' ' || d.name.surname AS full_name FROM drivers d
