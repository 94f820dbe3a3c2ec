WITH changes AS (
    SELECT *,
           category IS DISTINCT FROM lag(category) OVER (PARTITION BY ad_id ORDER BY seq) AS moved
    FROM (SELECT DISTINCT ad_id, seq, category FROM ad_events)
    WHERE ad_id IS NOT NULL AND category IS NOT NULL
), versions AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY ad_id ORDER BY seq) AS version_no
    FROM changes
)
SELECT ad_id, version_no, category, min(seq) AS from_seq,
       lead(min(seq)) OVER (PARTITION BY ad_id ORDER BY version_no) AS until_seq, count(*) AS events
FROM versions
GROUP BY ad_id, version_no, category
