-- Each unbroken spell of a team under one name. A spell ends at the first snapshot that lacks it.
WITH dated AS (
    SELECT c.constructorId, c.name, c.file_date,
           min(d.file_date) FILTER (s.constructorId IS NULL) AS valid_to
    FROM constructors c
    LEFT JOIN (SELECT DISTINCT file_date FROM constructors) d ON d.file_date > c.file_date
    LEFT JOIN constructors s ON s.file_date = d.file_date AND s.constructorId = c.constructorId
                            AND s.name IS NOT DISTINCT FROM c.name
    GROUP BY ALL
)
SELECT constructorId AS constructor_id, name, min(file_date) AS valid_from, valid_to
FROM dated
GROUP BY ALL
