WITH past AS (
    SELECT ad_id, count(*) AS events, avg(score) AS mean
    FROM $archive_events
    WHERE plausible AND ad_id IS NOT NULL
    GROUP BY ad_id
), present AS (
    SELECT ad_id, count(*) AS events, avg(score) AS mean
    FROM $topic_events
    WHERE plausible
    GROUP BY ad_id
)
SELECT ad_id,
       CASE WHEN past.events IS NULL THEN 'new' WHEN present.events IS NULL THEN 'ended'
            ELSE 'continuing' END AS presence,
       coalesce(past.events, 0) AS past_events, coalesce(present.events, 0) AS present_events,
       past.mean AS past_avg, present.mean AS present_avg
FROM past FULL JOIN present USING (ad_id)
