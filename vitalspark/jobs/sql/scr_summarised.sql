-- uses: scr_increase, marker_levels
WITH scored AS (
    SELECT id, session, marker_name, level, rise AS scr_increase,
        rise - max(rise) FILTER (marker_name = 'Baseline') OVER (PARTITION BY id, session ORDER BY level) AS scr_reactivity,
        (rise - avg(rise) OVER person) / nullif(stddev_samp(rise) OVER person, 0) AS scr_increase_std
    FROM (SELECT * RENAME (scr_increase AS rise) FROM scr_increase) JOIN marker_levels USING (marker_name)
    WINDOW person AS (PARTITION BY id)
)
SELECT * EXCLUDE (level),
    row_number() OVER (PARTITION BY id, session ORDER BY scr_increase_std DESC NULLS LAST, level)::INT AS order_scr_increase
FROM scored
