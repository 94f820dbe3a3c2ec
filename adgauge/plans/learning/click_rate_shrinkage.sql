WITH ads AS (
    SELECT ad_id, count(*) AS events, count(*) FILTER (is_click) AS clicks,
           sum(clicks) OVER () / sum(events) OVER () AS m
    FROM $archive_events
    WHERE ad_id IS NOT NULL
    GROUP BY ad_id
), fits AS (
    SELECT s, avg(lgamma(clicks + s * m) - lgamma(s * m)
                  + lgamma(events - clicks + s * (1 - m)) - lgamma(s * (1 - m))
                  + lgamma(s) - lgamma(events + s)) AS fit
    FROM ads, (SELECT (1 << power)::INT AS s FROM range(13) AS powers(power))
    WHERE m > 0 AND m < 1
    GROUP BY s
), prior AS (
    SELECT coalesce(min(s), 1) AS s FROM fits WHERE fit >= (SELECT max(fit) FROM fits) - 1e-9
)
SELECT ad_id, events, clicks, s AS prior_strength, (clicks + s * m) / (events + s) AS click_rate
FROM ads, prior
