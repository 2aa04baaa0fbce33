-- A model is skipped if any checked model upstream of it has a failed check.
WITH models (model, size, upstream) AS (
    SELECT 'stage_readings', count(*), []::VARCHAR[] FROM stage_readings
    UNION ALL SELECT 'stage_units', count(*), [] FROM stage_units
    UNION ALL SELECT 'stage_prices', count(*), [] FROM stage_prices
    UNION ALL SELECT 'attribute_readings', count(*), [] FROM attribute_readings
    UNION ALL SELECT 'operator_period', count(*), [] FROM operator_period
    UNION ALL SELECT 'fuel_mix', count(*), [] FROM fuel_mix
    UNION ALL SELECT 'national_period', count(*), ['operator_period'] FROM national_period
    UNION ALL SELECT 'operator_revenue', count(*), ['operator_period', 'stage_prices']
        FROM operator_revenue
    UNION ALL SELECT 'operator_daily', count(*),
        ['operator_period', 'stage_prices', 'operator_revenue', 'fuel_mix'] FROM operator_daily
), failures AS (
    SELECT model AS culprit FROM quality_report WHERE NOT passed
), judged AS (
    SELECT
        *,
        EXISTS (SELECT 1 FROM failures WHERE list_contains(upstream, culprit)) AS skipped,
        (SELECT count(*) FROM failures WHERE culprit = model) AS failed
    FROM models
)
SELECT
    model,
    CASE WHEN skipped THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
    if(skipped, NULL, size) AS row_count,
    if(skipped, NULL, failed) AS failed_checks
FROM judged
