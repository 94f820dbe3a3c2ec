WITH gaps AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER viewer) > 1800000000 AS returns
    FROM $topic_events
    WHERE plausible AND attr <> ''
    WINDOW viewer AS (PARTITION BY attr ORDER BY arrived_at, seq)
), numbered AS (
    SELECT *, count(*) FILTER (returns) OVER (PARTITION BY attr ORDER BY arrived_at, seq) AS session
    FROM gaps
)
SELECT attr, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS events,
       count(*) FILTER (is_click) AS clicks, count(DISTINCT ad_id) AS ads, sum(score) AS score_sum
FROM numbered
GROUP BY attr, session
