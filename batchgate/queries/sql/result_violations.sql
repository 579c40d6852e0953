SELECT * FROM violations WHERE position >= 7
