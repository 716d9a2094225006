-- Each line of the export with its place in its file, the verdicts on the file and the line, and its fields.
SELECT file_name, line, row_number() OVER file AS place,
       first_value(line) OVER file =
           'SaleID,ProductID,ProductName,Brand,Category,RetailerID,RetailerName,Channel,Location,Quantity,Price,Date'
           AS accepted,
       regexp_full_match(line || ',', '(("(?:[^"]|"")*"|[^,"][^,]*|),)+') AS well_formed,
       regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS fields
FROM export_lines
WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
