WITH events AS ${timed_events} FROM ${bursts}
