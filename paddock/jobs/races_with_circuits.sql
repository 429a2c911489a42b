-- Each race whose circuit exists, with season, name, start time (UTC) and circuit location.
SELECT ra.raceId AS race_id,
       ra.year AS race_year,
       ra.name AS race_name,
       CAST(try_strptime(CAST(ra.date AS VARCHAR) || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS race_date,
       ci.location AS circuit_location
FROM races ra
JOIN circuits ci ON ra.circuitId = ci.circuitId
