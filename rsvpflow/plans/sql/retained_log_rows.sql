-- Log rows appended at or after 02:30, seven hours before 2026-05-15 09:30 UTC.
SELECT "partition", "offset" FROM rsvp_log
WHERE "timestamp" >= TIMESTAMPTZ '2026-05-15 02:30:00+00'
