WITH RECURSIVE links AS MATERIALIZED (
    SELECT attr, ad_id, count(*) FILTER (is_click) AS clicks
    FROM (SELECT DISTINCT * FROM $archive_events)
    WHERE ad_id IS NOT NULL AND attr <> ''
    GROUP BY attr, ad_id
    HAVING clicks >= 4 AND clicks > count(*) - clicks
), reached AS (
    SELECT ad_id, ad_id AS origin FROM links
    UNION
    SELECT onward.ad_id, origin
    FROM reached JOIN links USING (ad_id) JOIN links AS onward ON onward.attr = links.attr
), ringed AS (
    SELECT *
    FROM links JOIN (SELECT ad_id, min(origin) AS ring_id FROM reached GROUP BY ad_id) USING (ad_id)
), members AS (
    SELECT 'ad' AS member_kind, ad_id AS member_id, ring_id FROM ringed
    UNION
    SELECT 'viewer', attr, ring_id FROM ringed
), rings AS (
    SELECT ring_id, count(DISTINCT attr) AS ring_viewers, count(DISTINCT ad_id) AS ring_ads,
           sum(clicks)::BIGINT AS ring_clicks
    FROM ringed
    GROUP BY ring_id
)
SELECT * FROM members JOIN rings USING (ring_id)
