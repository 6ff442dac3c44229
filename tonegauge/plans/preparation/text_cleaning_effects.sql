WITH cleaned AS (
    SELECT text,
        lower(replace(text, 'İ', 'i' || chr(775))) AS lower_cased,
        replace(lower_cased, chr(10), '') AS no_newlines,
        regexp_replace(no_newlines, 'rt[\s\v]+', '', 'g') AS no_marks,
        regexp_replace(no_marks, '[\s\v]*@\w+', '', 'g') AS no_mentions,
        regexp_replace(no_mentions, '[\s\v]*#\w+', '', 'g') AS no_hashtags,
        regexp_replace(no_hashtags, '(https|http|htt)://[\w/%.-]+', '', 'g')
            .regexp_replace('(https|http|htt)://[\w/%.-]+[\s\v]+', '', 'g')
            .regexp_replace('(https|http|htt)//[\w/%.-]+[\s\v]+', '', 'g')
            .regexp_replace('(https|http|htt)//[\w/%.-]+', '', 'g') AS no_links,
        [text, lower_cased, no_newlines, no_marks, no_mentions, no_hashtags, no_links] AS stages
    FROM airline_posts
), changes AS (
    SELECT unnest(range(1, 7)) AS position, unnest(stages[:6]) AS before, unnest(stages[2:]) AS after FROM cleaned
), steps (position, step) AS (
    VALUES (1, 'lower_cased'), (2, 'without_newlines'), (3, 'without_repost_marks'), (4, 'without_mentions'),
        (5, 'without_hashtags'), (6, 'without_links')
)
SELECT position::INTEGER AS position, step, count(*) FILTER (before <> after) AS n_changed,
    coalesce(sum(length(before) - length(after)), 0)::BIGINT AS n_chars_removed
FROM steps LEFT JOIN changes USING (position)
GROUP BY ALL
