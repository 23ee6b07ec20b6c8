-- uses: current_events
SELECT account_id, channel, id, seq, recv_ts, payload FROM current_events
