WITH silver AS ${cleaned_events} SELECT * EXCLUDE (date) FROM ${first_deliveries}
