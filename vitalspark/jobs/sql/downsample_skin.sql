-- uses: skin_blocks
SELECT * EXCLUDE (n_samples) FROM skin_blocks
