SELECT * FROM violations WHERE position <= 6
