WITH posts AS MATERIALIZED (SELECT row_number() OVER () AS post, sentiment, tokens, is_equal FROM ${scored_table}),
tokenized AS (SELECT post, sentiment, tokens FROM posts),
hits AS MATERIALIZED (
    SELECT 'initial' AS name, post, is_equal = 1 AS is_right FROM posts
    UNION ALL (
        WITH model AS ${job_train}
        SELECT 'retrained', post, sentiment IS NOT DISTINCT FROM sentiment_computed FROM ${classified}
    )
    UNION ALL (
        WITH model AS ${update_model}
        SELECT 'updated', post, sentiment IS NOT DISTINCT FROM sentiment_computed FROM ${classified}
    )
),
duels AS MATERIALIZED (
    SELECT live, candidate, count(old.post) AS n_posts,
        count(*) FILTER (old.is_right) AS n_live_correct, count(*) FILTER (new.is_right) AS n_candidate_correct,
        count(*) FILTER (new.is_right AND NOT old.is_right) AS n_gained,
        count(*) FILTER (old.is_right AND NOT new.is_right) AS n_lost,
        n_gained > n_lost AS promoted, if(promoted, candidate, live) AS live_after
    FROM (VALUES ('initial', 'retrained'), ('initial', 'updated'), ('retrained', 'updated')) AS pairs(live, candidate)
    LEFT JOIN hits AS old ON old.name = live
    LEFT JOIN hits AS new ON new.name = candidate AND new.post = old.post
    WHERE candidate = 'updated' OR EXISTS (FROM ${file_examples})
    GROUP BY live, candidate
)
SELECT * EXCLUDE (live)
FROM duels
WHERE candidate = 'retrained' OR live = coalesce((SELECT live_after FROM duels WHERE candidate = 'retrained'), 'initial')
