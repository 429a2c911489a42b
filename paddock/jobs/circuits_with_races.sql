-- Circuits with id below 70 that hosted at least one race, each once.
WITH c AS (
    SELECT circuitId AS circuit_id, name AS circuit_name, location, country
    FROM circuits
    WHERE circuitId < 70
),
r AS (
    SELECT circuitId AS circuit_id, name AS race_name, round, year AS race_year
    FROM races
)
SELECT c.circuit_name, c.location, c.country
FROM c WHERE EXISTS (SELECT 1 FROM r WHERE r.circuit_id = c.circuit_id)
