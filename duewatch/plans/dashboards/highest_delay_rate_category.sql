SELECT risk_category, actual_delay_rate
FROM $risk_summary
WHERE actual_delay_rate IS NOT NULL
ORDER BY actual_delay_rate DESC, list_position(['High', 'Medium', 'Low'], risk_category)
LIMIT 1
