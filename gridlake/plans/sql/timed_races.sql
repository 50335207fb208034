-- Every snapshot of the calendar, with each race's start in UTC.
SELECT *,
       CASE WHEN regexp_full_match("time", '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN "date" + TRY_CAST("time" AS TIME) END AS race_timestamp
FROM races
