-- uses: analysed_segments
WITH cells AS (
    SELECT id, lower(concat_ws('_', unnest(['rmssd', 'meanhr']), session, marker)) AS cell, unnest([rmssd, meanhr]) AS value
    FROM analysed_segments
)
PIVOT cells ON cell IN (
    'rmssd_aap_1', 'rmssd_aap_3', 'rmssd_aap_5', 'rmssd_aap_7', 'rmssd_aap_9',
    'rmssd_aap_11', 'rmssd_aap_13', 'rmssd_aap_15', 'rmssd_aap_17',
    'rmssd_puzzle_1', 'rmssd_puzzle_3', 'rmssd_puzzle_5', 'rmssd_puzzle_7', 'rmssd_puzzle_9',
    'meanhr_aap_1', 'meanhr_aap_3', 'meanhr_aap_5', 'meanhr_aap_7', 'meanhr_aap_9',
    'meanhr_aap_11', 'meanhr_aap_13', 'meanhr_aap_15', 'meanhr_aap_17',
    'meanhr_puzzle_1', 'meanhr_puzzle_3', 'meanhr_puzzle_5', 'meanhr_puzzle_7', 'meanhr_puzzle_9'
) USING max(value) GROUP BY id
