-- One current name per carrier code: the last line's description, year range removed.
SELECT Code, regexp_replace(arg_max(Description, line_no), '\s*\(\d{4}.*\)', '') AS Description
FROM airline_lookup
GROUP BY Code
