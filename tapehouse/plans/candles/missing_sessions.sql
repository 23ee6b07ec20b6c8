-- uses: holes
SELECT * FROM holes
