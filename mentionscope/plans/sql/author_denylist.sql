SELECT post_id, screen_name, text FROM social_posts
WHERE screen_name IS NULL OR lower(screen_name) NOT IN ('pkgwatchfeed', 'releases_mirror', 'org_announce')
