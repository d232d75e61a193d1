i.store_id = l.store_id
AND i.bill_no IS NOT DISTINCT FROM l.bill_no
AND i.line_no IS NOT DISTINCT FROM l.line_no
