-- Every date text in a reply that starts with a real day or is exactly a real month.
WITH texts AS (
    SELECT unnest(bars).date_text AS date_text FROM quote_responses
    UNION SELECT unnest(points).date_text FROM series_responses
),
starts AS (
    SELECT date_text, if(length(date_text) = 7, date_text || '-01', left(date_text, 10)) AS start
    FROM texts
)
SELECT date_text, try_cast(start AS DATE) AS day
FROM starts
WHERE regexp_full_match(start, '\d\d\d\d-\d\d-\d\d') AND day IS NOT NULL AND start >= '0001'
