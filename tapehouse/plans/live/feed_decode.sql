-- uses: typed_messages
SELECT seq, recv_ts, symbol, type, list_sort(list_distinct(keys)) AS key_names, field.* FROM typed_messages
