WITH traffic_risk AS MATERIALIZED $route_traffic_from_volume
SELECT * FROM (
    WITH weather_risk AS $weather_risk_from_reports,
        carrier_reliability AS $carrier_reliability_from_history
    SELECT * FROM $silver_enrichment
)
