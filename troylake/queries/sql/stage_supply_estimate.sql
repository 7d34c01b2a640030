WITH plan_years AS (
    SELECT *, coalesce(first_year, 2010) AS start_year,
           unnest(generate_series(coalesce(first_year, 2010), coalesce(last_year, 2026)))
               AS plan_year
    FROM supply_plans
)
SELECT plan_id, market_id, plan_year::INTEGER AS production_year,
       coalesce(region_or_country, 'WORLD') AS region_or_country,
       coalesce(base_tonnes, 3500) + coalesce(step_tonnes, 20) * (plan_year - start_year)
           AS production_tonnes
FROM plan_years
