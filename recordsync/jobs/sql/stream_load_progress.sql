SELECT load_id, to_timestamp(floor(epoch_us(sent_at) / 3600000000) * 3600) AS hour_start, count(*) AS responses,
       count(*) FILTER (results IS NULL) AS faults,
       CAST(coalesce(sum(len([r FOR r IN results IF r.success])), 0) AS BIGINT) AS succeeded,
       CAST(coalesce(sum(len([r FOR r IN results IF r.success IS NOT TRUE])), 0) AS BIGINT) AS failed
FROM bulk_results
GROUP BY 1, 2
