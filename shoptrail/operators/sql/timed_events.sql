-- Events with a readable time.
SELECT * FROM ${identified_events} WHERE date IS NOT NULL
