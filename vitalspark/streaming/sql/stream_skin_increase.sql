-- uses: skin_rises
SELECT * FROM skin_rises
