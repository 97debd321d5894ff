SELECT *, CAST(hour("timestamp") AS INTEGER) AS hour, ${session_id} AS session_id
FROM ${cleaned_events}
