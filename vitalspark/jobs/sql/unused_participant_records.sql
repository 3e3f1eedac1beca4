-- uses: coded_participants
SELECT row_no, code, id, if(id IS NULL, 'blank_code', 'repeated_code') AS reason
FROM coded_participants QUALIFY id IS NULL OR row_no > min(row_no) OVER (PARTITION BY id)
