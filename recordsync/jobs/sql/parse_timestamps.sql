-- uses: feed
SELECT row_id, changed_at, @instant(changed_at) AS changed_ts FROM feed
