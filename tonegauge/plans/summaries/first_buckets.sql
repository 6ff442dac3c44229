SELECT row_number() OVER (ORDER BY date NULLS FIRST, hour)::INTEGER AS position, *
FROM ${hourly_summary}
QUALIFY position <= 30
