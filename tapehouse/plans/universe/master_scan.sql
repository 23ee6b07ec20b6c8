-- uses: master_keys
SELECT * FROM master_keys
