SELECT post_id, count(*) AS n_rows FROM social_posts GROUP BY post_id HAVING count(*) > 1
