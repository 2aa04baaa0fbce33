-- Attributed readings whose fuel_type is the fuel or its bucket.
SELECT * REPLACE (
    coalesce(
        fuel_type,
        if(regexp_matches(lower(lead_party_name), 'market coupling|interconnector'),
            'INTERCONNECTOR', 'TRADING/AGGREGATOR')
    ) AS fuel_type
)
FROM attribute_readings
