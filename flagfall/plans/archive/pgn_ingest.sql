SELECT * FROM accepted_record
