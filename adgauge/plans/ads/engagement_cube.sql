SELECT ['date_category', 'date', 'category', 'total'][grouping(arrival_date, category) + 1]
           AS grain,
       arrival_date, category, count(*) AS events, count(*) FILTER (is_click) AS clicks,
       count(DISTINCT ad_id) AS ads, count(DISTINCT nullif(attr, '')) AS viewers,
       avg(score) AS avg_score, avg(score) FILTER (NOT is_click) AS avg_watched
FROM $archive_events
WHERE plausible
GROUP BY CUBE (arrival_date, category)
HAVING count(*) > 0
