WITH policy AS (SELECT 3 AS max_attempts)
SELECT * FROM {fetch_outcomes}
