SELECT coalesce(greatest((SELECT max(posted_at) FROM post_ledger),
                         (SELECT max(check_time) FROM run_log WHERE pipeline = 'social')) AT TIME ZONE 'UTC',
                TIMESTAMP '2024-06-23 18:00:00') AS cutoff
