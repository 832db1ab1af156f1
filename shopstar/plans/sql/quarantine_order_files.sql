-- uses: order_checks
SELECT order_id, file_name, raw_lmd AS last_modified_date, len(reasons) = 0 AS is_valid, reasons FROM checked
