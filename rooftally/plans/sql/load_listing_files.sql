SELECT * FROM accepted_records
