-- uses: skin_steps
WITH directed AS (
    SELECT id, session, marker, unnest(['positive', 'negative', 'none']) AS direction,
        unnest([if(step < 0, 0, step), if(step > 0, 0, step), step]) AS change
    FROM skin_steps
)
SELECT id, session, marker, direction, count(change) AS n_diffs,
    avg(change) AS mean_change, sum(change) AS sum_change, median(change) AS median_change
FROM directed GROUP BY ALL
