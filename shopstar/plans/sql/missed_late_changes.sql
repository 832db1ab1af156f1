-- uses: order_bookmarks
SELECT order_id, last_modified_date, file_name, bookmark FROM marked WHERE ts > initial AND ts <= bookmark
