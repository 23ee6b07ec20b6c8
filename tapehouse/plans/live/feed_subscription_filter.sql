-- uses: messages, listed
SELECT seq, recv_ts, symbol, kind, if(type = 'dp', 'DepthUpdate', 'SymbolUpdate') AS channel, message
FROM messages JOIN listed USING (symbol)
WHERE type IN ('sf', 'if') AND kind <> 'option' OR type = 'dp' AND kind IN ('equity', 'future')
