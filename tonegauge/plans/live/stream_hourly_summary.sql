FROM ${hourly_summary}
