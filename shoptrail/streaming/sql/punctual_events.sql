-- Events dated their run date or one of the two days before.
SELECT * FROM ${timed_events} WHERE run_date - date BETWEEN 0 AND 2
