WITH audiences AS (
    SELECT ad_id, attr, count(*) OVER (PARTITION BY ad_id) AS viewers
    FROM (SELECT DISTINCT ad_id, attr FROM ad_events WHERE attr <> '')
)
SELECT a.ad_id AS ad_a, b.ad_id AS ad_b, a.viewers AS viewers_a, b.viewers AS viewers_b,
       count(*) AS shared_viewers, count(*) / (a.viewers + b.viewers - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.attr = b.attr AND a.ad_id < b.ad_id
GROUP BY ad_a, ad_b, viewers_a, viewers_b
HAVING count(*) >= 3 AND count(*) * 10 >= a.viewers + b.viewers - count(*)
