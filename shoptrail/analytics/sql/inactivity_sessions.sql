WITH events AS ${timed_events} FROM ${visits}
