-- Each driver's finishes against every teammate, per season.
-- uses: calendar_results
SELECT me.race_year, me.driverId AS driver_id, count(DISTINCT me.raceId) AS races,
       count(*) FILTER (me.positionOrder < mate.positionOrder) AS ahead,
       count(*) FILTER (me.positionOrder > mate.positionOrder) AS behind,
       count(*) FILTER (me.positionOrder = mate.positionOrder) AS level
FROM calendar_results me JOIN calendar_results mate USING (raceId, constructorId)
WHERE me.driverId <> mate.driverId
  AND me.positionOrder IS NOT NULL AND mate.positionOrder IS NOT NULL
GROUP BY ALL
