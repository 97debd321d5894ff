WITH gold AS ${silver_to_gold}
SELECT *, count(*) AS violations FROM ${rule_breaches} GROUP BY ALL
