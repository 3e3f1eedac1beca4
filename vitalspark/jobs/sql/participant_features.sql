-- uses: covariates, hrv_wide_table
SELECT * FROM covariates LEFT JOIN hrv_wide_table USING (id)
