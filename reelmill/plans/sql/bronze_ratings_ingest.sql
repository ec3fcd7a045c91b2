SELECT * EXCLUDE (_recordNumber) FROM yearly_file_records
