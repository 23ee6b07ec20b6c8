-- uses: fused_ticks, listed
SELECT * EXCLUDE (kind, first_seq, n_messages) FROM fused_ticks SEMI JOIN listed USING (symbol) WHERE kind = 'equity'
