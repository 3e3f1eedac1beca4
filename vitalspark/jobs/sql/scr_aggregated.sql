-- uses: scr_increase
WITH pooled AS (
    SELECT id, session,
        CASE WHEN marker_name IN ('Picture three', 'Picture five', 'Picture six') THEN 'aap_dyadic'
             WHEN marker_name IN ('Picture two', 'Picture four', 'Picture seven', 'Picture eight') THEN 'aap_single'
             WHEN marker_name = 'Baseline' AND session = 'AAP' THEN 'aap_baseline'
             WHEN contains(marker_name, 'Puzzle') THEN 'puzzle_task'
             WHEN marker_name = 'Baseline' AND session = 'PUZZLE' THEN 'puzzle_baseline' END AS aggregated_marker,
        avg(rises.scr_increase) AS rise
    FROM scr_increase AS rises GROUP BY ALL
)
SELECT id, session, aggregated_marker, rise AS scr_increase,
    (rise - avg(rise) OVER recording) / nullif(stddev_samp(rise) OVER recording, 0) AS scr_increase_std,
    rise - last_value(if(contains(aggregated_marker, 'baseline'), rise, NULL) IGNORE NULLS)
        OVER (recording ORDER BY aggregated_marker) AS scr_reactivity
FROM pooled WHERE aggregated_marker IS NOT NULL
WINDOW recording AS (PARTITION BY id, session)
