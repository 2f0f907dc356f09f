-- uses: clean_crm_export
SELECT * FROM clean_crm_export
