-- uses: listed
SELECT kind, place::INT AS place, symbol, if(kind = 'option', right(symbol, 2), NULL) AS side
FROM listed
WHERE place <= 5
