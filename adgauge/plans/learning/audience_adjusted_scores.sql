-- Odd steps hold the effects of ads, even steps those of viewers.
WITH RECURSIVE counted AS MATERIALIZED (
    SELECT ad_id, attr, score, avg(score) OVER () AS m
    FROM $archive_events
    WHERE plausible AND ad_id IS NOT NULL AND attr <> ''
), sides AS MATERIALIZED (
    SELECT 0 AS parity, attr AS known, ad_id AS solved, score - m AS residual FROM counted
    UNION ALL
    SELECT 1, ad_id, attr, score - m FROM counted
), effects AS (
    SELECT DISTINCT 0 AS step, attr AS id, 0::DOUBLE AS effect FROM counted
    UNION ALL
    SELECT step + 1, solved, sum(residual - effect) / (count(*) + 10)
    FROM effects JOIN sides ON known = id AND parity = step % 2
    WHERE step < 19
    GROUP BY step, solved
)
SELECT ad_id, count(*) AS events, avg(score) AS avg_score, max(m + effect) AS adjusted_score
FROM counted JOIN effects ON id = ad_id AND step = 19
GROUP BY ad_id
