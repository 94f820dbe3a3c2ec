WITH entries AS (
    SELECT ad_id, arrival_date, category, min(seq) AS first_seq, sum(points)::BIGINT AS score_sum,
           count(*) AS event_count, max(event_ms) AS event_ms
    FROM $archive_events
    WHERE ad_id IS NOT NULL
    GROUP BY ad_id, arrival_date, category
)
SELECT ad_id, arrival_date, greatest(max(event_ms), 0) AS max_event_ms,
       list(struct_pack(first_seq, category, score_sum, event_count) ORDER BY first_seq)
           AS categories
FROM entries
GROUP BY ad_id, arrival_date
