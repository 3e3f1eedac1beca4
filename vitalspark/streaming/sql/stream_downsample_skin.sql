-- uses: skin_blocks
SELECT * FROM skin_blocks
