WITH RECURSIVE holders AS (
    SELECT DISTINCT store_id, bill_no, line_no, source_file
    FROM (FROM lake_lines UNION ALL BY NAME FROM incoming_lines)
), links AS (
    SELECT DISTINCT a.source_file, b.source_file AS other
    FROM holders a
    JOIN holders b USING (store_id, bill_no, line_no)
    WHERE a.source_file <> b.source_file
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.source_file, links.other FROM reach JOIN links ON reach.other = links.source_file
)
SELECT source_file, first(other ORDER BY lower(other), other) AS family, count(*) AS family_files,
       count(links.other) AS linked_files
FROM reach
LEFT JOIN links USING (source_file, other)
GROUP BY ALL
