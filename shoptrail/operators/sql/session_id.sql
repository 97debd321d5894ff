-- The hash of a row's user, address and event date.
sha256(concat_ws('-', user_id, ip_address, CAST(date AS VARCHAR)))
