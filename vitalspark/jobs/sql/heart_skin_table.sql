-- uses: heart_task_means, scr_summarised
SELECT id, session, marker_name,
    CASE WHEN skin.id IS NULL THEN 'heart' WHEN heart.id IS NULL THEN 'skin' ELSE 'both' END AS source,
    coalesce(n_segments, 0) AS n_segments, rmssd, meanhr, scr_increase, scr_reactivity
FROM heart_task_means AS heart FULL JOIN scr_summarised AS skin USING (id, session, marker_name)
