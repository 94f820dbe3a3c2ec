-- Each stored summary once, if it has events and a finite sum.
SELECT DISTINCT * FROM past_summaries WHERE isfinite(score_sum) AND event_count >= 1
