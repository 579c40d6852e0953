SELECT * EXCLUDE date_cell, date_added IS NULL AS date_unreadable FROM staged
