-- count, mean, sample stddev, min and max of the numeric circuit columns, as doubles.
WITH c AS (
    SELECT CAST(circuitId AS DOUBLE) AS circuit_id,
           CAST(lat AS DOUBLE) AS latitude,
           CAST(lng AS DOUBLE) AS longitude,
           CAST(alt AS DOUBLE) AS altitude
    FROM circuits
)
SELECT 'count' AS statistic,
       CAST(COUNT(circuit_id) AS DOUBLE) AS circuit_id, CAST(COUNT(latitude) AS DOUBLE) AS latitude,
       CAST(COUNT(longitude) AS DOUBLE) AS longitude, CAST(COUNT(altitude) AS DOUBLE) AS altitude
FROM c
UNION ALL
SELECT 'mean', AVG(circuit_id), AVG(latitude), AVG(longitude), AVG(altitude) FROM c
UNION ALL
SELECT 'stddev', STDDEV_SAMP(circuit_id), STDDEV_SAMP(latitude), STDDEV_SAMP(longitude), STDDEV_SAMP(altitude) FROM c
UNION ALL
SELECT 'min', MIN(circuit_id), MIN(latitude), MIN(longitude), MIN(altitude) FROM c
UNION ALL
SELECT 'max', MAX(circuit_id), MAX(latitude), MAX(longitude), MAX(altitude) FROM c
