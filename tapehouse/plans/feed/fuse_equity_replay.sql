-- uses: fused_ticks
SELECT * EXCLUDE (kind) FROM fused_ticks WHERE kind = 'equity'
