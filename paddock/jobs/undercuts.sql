-- Each pit stop with the rivals up to 5 seconds ahead who stopped later, and who was in front afterwards.
WITH stops AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
trace AS (
    SELECT raceId, driverId, lap, SUM(ms) OVER (PARTITION BY raceId, driverId ORDER BY lap)::BIGINT AS elapsed
    FROM (SELECT raceId, driverId, lap, MIN(milliseconds) AS ms FROM lap_times GROUP BY ALL)
),
pairs AS (
    SELECT s.raceId, s.driverId, s.lap, r.driverId AS rival, d.elapsed - r.elapsed AS gap_before,
        (SELECT MIN(t.lap) FROM stops t WHERE t.raceId = r.raceId AND t.driverId = r.driverId AND t.lap >= s.lap) AS rival_lap
    FROM stops s
    JOIN trace d ON d.raceId = s.raceId AND d.driverId = s.driverId AND d.lap = s.lap - 1
    JOIN trace r ON r.raceId = s.raceId AND r.lap = s.lap - 1
    WHERE d.elapsed - r.elapsed BETWEEN 1 AND 5000
)
SELECT p.raceId AS race_id, p.driverId AS driver_id, p.lap, p.rival AS rival_id, p.rival_lap,
    p.gap_before AS gap_before_ms, d.elapsed - r.elapsed AS gap_after_ms, d.elapsed < r.elapsed AS gained
FROM pairs p
JOIN trace d ON d.raceId = p.raceId AND d.driverId = p.driverId AND d.lap = p.rival_lap + 1
JOIN trace r ON r.raceId = p.raceId AND r.driverId = p.rival AND r.lap = p.rival_lap + 1
WHERE p.rival_lap > p.lap
    AND NOT EXISTS (
        SELECT 1 FROM stops t
        WHERE t.raceId = p.raceId AND t.driverId = p.driverId AND t.lap > p.lap AND t.lap <= p.rival_lap + 1
    )
    AND NOT EXISTS (
        SELECT 1 FROM stops t WHERE t.raceId = p.raceId AND t.driverId = p.rival AND t.lap = p.rival_lap + 1
    )
