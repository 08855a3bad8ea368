SELECT term, count(*) FILTER (mentioned) AS n_matching, count(posts.term) AS n_posts
FROM (VALUES ('Great'), ('Tax'), ('Zolmavik'), ('Quenoria'), ('QZL')) terms (term)
LEFT JOIN {{post_topics}} posts USING (term)
GROUP BY term
