-- The UTC instant that the text in "timestamp" names, or null if it is not ISO-8601.
CASE WHEN regexp_full_match("timestamp",
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?')
THEN CASE WHEN regexp_matches("timestamp", '[+-]\d\d:\d\d$')
          THEN make_timestamp(epoch_us(TRY_CAST("timestamp" AS TIMESTAMPTZ)))
          ELSE TRY_CAST(rtrim("timestamp", 'Z') AS TIMESTAMP) END
END
