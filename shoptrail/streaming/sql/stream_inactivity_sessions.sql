WITH events AS ${punctual_events}
SELECT user_id, started_at, ended_at, events, purchases FROM ${visits}
