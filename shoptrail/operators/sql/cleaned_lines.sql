-- The records on the raw lines as silver keeps them.
WITH delivered AS ${line_records} FROM ${cleaned}
