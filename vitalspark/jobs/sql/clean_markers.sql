-- uses: sheet_rows, clock_ratios
WITH numbered AS (
    SELECT id, session,
        row_number() OVER (
            PARTITION BY id, session ORDER BY sheet, CASE sheet WHEN 'aap_sheet' THEN seconds END NULLS LAST, row_no
        ) AS marker,
        round_even(seconds * CASE sheet WHEN 'aap_sheet' THEN 1 ELSE coalesce(ratio, 1) END, 0)::INT AS time,
        marker_name
    FROM sheet_rows LEFT JOIN clock_ratios USING (id)
)
SELECT * FROM numbered WHERE marker_name IS NOT NULL AND id NOT IN ('001S', '017M', '021M', '047M')
