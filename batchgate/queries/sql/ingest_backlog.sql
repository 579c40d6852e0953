SELECT * FROM new_log
