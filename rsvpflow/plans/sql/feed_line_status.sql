-- Each captured line as the producer treats it.
SELECT path, line_no,
       CASE WHEN line = '' THEN 'skipped'
            WHEN json_valid(line) AND left(line, 1) <> chr(65279) THEN 'valid'
            ELSE 'rejected' END AS status
FROM feed_lines
