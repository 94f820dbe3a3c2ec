WITH entries AS (
    SELECT *, unnest(categories) AS entry, unnest(range(len(categories)))::INT AS pos
    FROM (SELECT DISTINCT * FROM stored_profiles)
)
SELECT profile_id, pos, ad_id, max_event_ms, entry.category, entry.score_sum, entry.event_count
FROM entries
WHERE entry IS NOT NULL
