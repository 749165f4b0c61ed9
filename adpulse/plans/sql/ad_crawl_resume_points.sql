-- Where each crawled page's result crawl stopped and the cursor to continue.
WITH p AS (
  SELECT page_id, file_no,
         response.data.ad_library_main.search_results_connection.page_info.has_next_page AS has_more,
         response.data.ad_library_main.search_results_connection.page_info.end_cursor AS cursor,
         coalesce(len(response.data.ad_library_main.search_results_connection.edges), 0) AS edges
  FROM ad_pages)
SELECT page_id, count(*) AS files, CAST(max(file_no) AS INTEGER) AS last_file_no,
       arg_max(has_more, file_no) AS has_more,
       CASE WHEN arg_max(has_more, file_no) THEN arg_max(cursor, file_no) END AS next_cursor,
       CAST(sum(edges) AS BIGINT) AS ads
FROM p GROUP BY page_id
