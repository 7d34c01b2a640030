SELECT today.source_id, today.month, 40 * today.a + 30 * today.b + 30 * today.c AS valuation_score,
       40 * (today.a - earlier.a) AS reserves_points, 30 * (today.b - earlier.b) AS currency_points,
       30 * (today.c - earlier.c) AS correlation_points,
       reserves_points + currency_points + correlation_points AS score_change
FROM {valuation_components} today
JOIN {valuation_components} earlier
    ON earlier.source_id = today.source_id AND earlier.month = today.month - INTERVAL 1 MONTH
