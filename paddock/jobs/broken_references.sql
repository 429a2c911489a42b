-- Ids that rows refer to but no table holds, with the number of rows that refer to them.
WITH used AS (
    SELECT 'races' AS table_name, 'circuit_id' AS column_name, circuitId AS id FROM races
    WHERE circuitId NOT IN (SELECT circuitId FROM circuits)
    UNION ALL
    SELECT t, 'race_id', raceId FROM (
        SELECT 'results' AS t, raceId FROM results UNION ALL SELECT 'lap_times', raceId FROM lap_times
        UNION ALL SELECT 'pit_stops', raceId FROM pit_stops UNION ALL SELECT 'qualifying', raceId FROM qualifying
    ) WHERE raceId NOT IN (SELECT raceId FROM races)
    UNION ALL
    SELECT t, 'driver_id', driverId FROM (
        SELECT 'results' AS t, driverId FROM results UNION ALL SELECT 'lap_times', driverId FROM lap_times
        UNION ALL SELECT 'pit_stops', driverId FROM pit_stops UNION ALL SELECT 'qualifying', driverId FROM qualifying
    ) WHERE driverId NOT IN (SELECT driverId FROM drivers)
    UNION ALL
    SELECT t, 'constructor_id', constructorId FROM (
        SELECT 'results' AS t, constructorId FROM results UNION ALL SELECT 'qualifying', constructorId FROM qualifying
    ) WHERE constructorId NOT IN (SELECT constructorId FROM constructors)
)
SELECT table_name, column_name, id AS missing_id, COUNT(*) AS row_count FROM used GROUP BY ALL
