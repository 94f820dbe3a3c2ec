SELECT ad_id, count(*) AS events, sum(score) / events AS avg_score,
       sum(points)::DOUBLE / events AS avg_points,
       rank() OVER (ORDER BY avg_score DESC) AS score_rank,
       rank() OVER (ORDER BY avg_points DESC) AS points_rank
FROM $archive_events
WHERE plausible AND ad_id IS NOT NULL
GROUP BY ad_id
