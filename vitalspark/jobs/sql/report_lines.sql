SELECT DISTINCT file_name, seq, CASE WHEN isfinite(value) THEN value END AS value,
    regexp_full_match(file_name, '[0-9]+[A-Z]_[A-Z]+_[1-9][0-9]{0,8}_hrvResults\.txt') AS used,
    regexp_replace(
        lower(trim(regexp_replace(replace(variable, '%', '_percent_'), '[^A-Za-z0-9]+', '_', 'g'), '_')), '_[0-9]+$', ''
    ) AS metric
FROM hrv_reports
