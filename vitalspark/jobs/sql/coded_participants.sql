SELECT *, nullif(trim(code, ' ' || chr(9) || chr(10) || chr(13)), '') AS number,
    repeat('0', 3 - length(number)) || number || 'S' AS id
FROM participants
