SELECT * FROM last_event
