WITH
-- include: _named_posts
done AS (SELECT 1)
SELECT n.post_id,
       '=HYPERLINK("' || replace(p.status_url, '"', '""') || '", "post")' AS post_cell,
       '=HYPERLINK("https://social.example/' || replace(p.screen_name, '"', '""') || '", "'
         || replace(p.screen_name, '"', '""') || '")' AS author_cell,
       '=HYPERLINK("https://docs.example.org/' || replace(n.packages[1], '"', '""') || '/", "'
         || replace(n.packages[1], '"', '""') || '")' AS docs_cell
FROM named n JOIN one_post p USING (post_id)
