SELECT risk_category, actual_delay_rate FROM $risk_summary
