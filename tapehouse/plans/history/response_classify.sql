-- uses: replies
SELECT response_id, symbol, status, code, message FROM replies
