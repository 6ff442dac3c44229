WITH relabelled AS (
    SELECT quarter, sentiment, if(abs(round(margin, 6)) > quarter / 4, sign(margin), 0) AS new_label
    FROM (SELECT *, unnest(range(13)) AS quarter FROM ${scored_table})
)
SELECT quarter / 4 AS band, count(*) FILTER (new_label = 0) AS n_neutral,
    count(*) FILTER (new_label = sentiment) AS n_correct, n_correct / nullif(count(new_label), 0) AS accuracy,
    row_number() OVER (ORDER BY n_correct DESC, quarter) = 1 AS is_best
FROM range(13) AS quarters (quarter) LEFT JOIN relabelled USING (quarter)
GROUP BY quarter
