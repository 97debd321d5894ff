WITH silver AS ${cleaned_events} FROM ${gold}
