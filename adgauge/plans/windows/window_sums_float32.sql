WITH sums AS (
    SELECT ad_id, (event_no - 1) // 300000 AS window_no, count(*) AS event_count,
           list_reduce(list(score::FLOAT ORDER BY seq), lambda a, b: a + b) AS sum32,
           sum(score) AS sum64
    FROM $numbered_archive
    GROUP BY ad_id, window_no
)
SELECT *,
       NOT isnan(sum32) AND (sum32::DOUBLE / event_count)::FLOAT > 0.05::DOUBLE AS engaged32,
       NOT isnan(sum64) AND (sum64 / event_count)::FLOAT > 0.05::DOUBLE AS engaged64
FROM sums
