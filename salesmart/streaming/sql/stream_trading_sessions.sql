WITH moments AS (
    SELECT store_id, ts, ts - lag(ts) OVER (PARTITION BY store_id ORDER BY ts) AS pause
    FROM (SELECT DISTINCT store_id, ts FROM incoming_lines WHERE ts IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY store_id ORDER BY ts)
                  AS session_no
    FROM moments
)
SELECT store_id, min(ts) AS session_start, max(ts) AS session_end,
       count(DISTINCT bill_no) AS bills, count(DISTINCT (bill_no, line_no)) AS lines
FROM incoming_lines
JOIN numbered USING (store_id, ts)
GROUP BY store_id, session_no
