WITH raw_posts AS (FROM airline_posts)
FROM ${usable_posts}
