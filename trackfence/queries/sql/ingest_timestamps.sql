-- The times of the handed-over rows.
SELECT transfer_id, fix_date, start_date, end_date FROM parsed_transfers t
