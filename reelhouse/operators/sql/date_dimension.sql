SELECT * FROM calendar
