-- The latest stored document of each report.
SELECT name, written_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY written_at DESC) AS rk FROM report_files
) WHERE rk = 1
