WITH entries AS (
    SELECT ad_id, category, min([profile_id, pos]) AS place,
           coalesce(sum(score_sum), 0)::BIGINT AS score_sum,
           coalesce(sum(event_count), 0)::BIGINT AS event_count
    FROM $profile_flatten
    GROUP BY ad_id, category
), lists AS (
    SELECT ad_id, list(struct_pack(category, score_sum, event_count) ORDER BY place) AS categories
    FROM entries
    GROUP BY ad_id
), ads AS (
    SELECT ad_id, count(DISTINCT profile_id) AS profiles,
           arg_min(max_event_ms, profile_id) AS left_event_ms, max(max_event_ms) AS max_event_ms
    FROM stored_profiles
    WHERE ad_id IS NOT NULL
    GROUP BY ad_id
)
SELECT ads.*, coalesce(categories, []) AS categories FROM ads LEFT JOIN lists USING (ad_id)
