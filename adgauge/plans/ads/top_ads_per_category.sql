WITH contenders AS (
    SELECT category, ad_id, count(*) AS events, sum(score) / events AS avg_score
    FROM $archive_events
    WHERE plausible AND ad_id IS NOT NULL
    GROUP BY category, ad_id
    HAVING events >= 50
)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY avg_score DESC, events DESC, ad_id))::INT
           AS place,
       ad_id, events, avg_score
FROM contenders
QUALIFY place <= 10
