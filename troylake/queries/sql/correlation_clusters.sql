WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([source_a, source_b]) AS one, unnest([source_b, source_a]) AS other
    FROM {instrument_pair_correlation}
    WHERE round(correlation, 6) >= 0.8
),
reachable(source_id, reached) AS (
    SELECT source_id, source_id FROM feed_catalog WHERE feed_role = 'price'
    UNION
    SELECT source_id, other FROM reachable JOIN links ON one = reached
)
SELECT source_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT source_id, min(reached) AS cluster_id FROM reachable GROUP BY ALL)
