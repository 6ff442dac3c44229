WITH bucketed AS (
    SELECT sentiment, sentiment_computed, unnest([
        {level: 'hour', airline: airline, date: date, hour: hour},
        {level: 'date', airline: airline, date: date, hour: NULL},
        {level: 'airline', airline: airline, date: NULL, hour: NULL},
        {level: 'total', airline: NULL, date: NULL, hour: NULL}
    ]) AS bucket
    FROM ${scored_table}
)
FROM ${compared}
