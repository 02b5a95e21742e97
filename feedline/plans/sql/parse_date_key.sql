SELECT run_id, ver_date,
       CASE WHEN regexp_full_match(ver_date, '[0-9]{8}')
            THEN CAST(try_strptime(ver_date, '%Y%m%d') AS DATE) END AS partition_date
FROM job_runs
