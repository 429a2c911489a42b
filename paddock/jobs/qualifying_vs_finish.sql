-- Each result beside its driver's best qualifying position in that race, and places gained.
WITH best AS (
    SELECT raceId, driverId, MIN(position) AS qualifying_position
    FROM qualifying
    GROUP BY raceId, driverId
)
SELECT r.resultId AS result_id,
       r.raceId AS race_id,
       r.driverId AS driver_id,
       b.qualifying_position,
       r.grid,
       r.position AS finish_position,
       b.qualifying_position - r.position AS places_gained
FROM results r
LEFT JOIN best b ON r.raceId = b.raceId AND r.driverId = b.driverId
