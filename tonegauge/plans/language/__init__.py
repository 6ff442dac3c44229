"""Term, tag and topic analysis of posts."""
