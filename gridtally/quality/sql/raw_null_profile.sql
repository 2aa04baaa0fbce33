-- Nulls per raw table, UTC day of ingestion and column.
WITH flags AS (
    SELECT 'readings' AS table_name, ingested_at AS pulled, COLUMNS(*) IS NULL AS "\0" FROM readings
    UNION ALL BY NAME
    SELECT 'units' AS table_name, ingested_at AS pulled, COLUMNS(*) IS NULL AS "\0" FROM units
    UNION ALL BY NAME
    SELECT 'prices' AS table_name, ingested_at AS pulled, COLUMNS(*) IS NULL AS "\0" FROM prices
)
SELECT
    table_name,
    timezone('UTC', pulled)::DATE AS ingest_date,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (is_null) AS null_rows,
    avg(is_null::INT) AS null_share
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (table_name, pulled)) INTO NAME column_name VALUE is_null)
GROUP BY ALL
