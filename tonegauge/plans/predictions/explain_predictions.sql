WITH posts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ${scored_table}),
weights AS ${train_naive_bayes},
terms AS (SELECT row_no, unnest(tokens) AS term FROM posts),
term_weights AS (
    SELECT term, coalesce(positive.log_prob, (SELECT max(log_unseen) FROM weights WHERE label = 4))
        - coalesce(negative.log_prob, (SELECT max(log_unseen) FROM weights WHERE label = 0)) AS weight
    FROM ${term_slots} AS hashed
    LEFT JOIN weights AS positive ON positive.slot = hashed.slot AND positive.label = 4
    LEFT JOIN weights AS negative ON negative.slot = hashed.slot AND negative.label = 0
), strongest AS (
    SELECT row_no, term AS top_term, round(weight * count(*), 6) AS pull
    FROM terms JOIN term_weights USING (term)
    WHERE weight IS NOT NULL
    GROUP BY row_no, term, weight
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY abs(pull) DESC, term) = 1
)
SELECT tweet_id, text, sentiment_computed, top_term, pull FROM posts LEFT JOIN strongest USING (row_no)
