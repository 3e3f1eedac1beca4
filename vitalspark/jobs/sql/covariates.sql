-- uses: coded_participants
WITH firsts AS (
    SELECT id, sex_0_1, age, trauma_sum, min_rt, mean_rt, alerting, orienting, executive, incong_acc, fac1, fac2, fac3
    FROM coded_participants
    WHERE id IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
)
SELECT id, CASE WHEN sex_0_1 = 0 THEN 'female' WHEN isfinite(sex_0_1) THEN 'male' END AS sex,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (id, sex_0_1))) THEN COLUMNS(* EXCLUDE (id, sex_0_1)) END
FROM firsts
