FROM ${score_posts}
