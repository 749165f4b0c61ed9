-- Files, edges, ads and dropped edges per crawled page.
WITH pages AS (SELECT page_id, response.data.ad_library_main.search_results_connection.edges AS e FROM ad_pages),
edges AS (SELECT page_id, unnest(e).node.collated_results AS c FROM pages),
counts AS (SELECT page_id, count(*) AS edges, count(*) FILTER (len(c) > 0) AS ads_written,
                  count(*) FILTER (len(c) > 0 AND c[1].page_id IS NOT NULL AND c[1].page_id IS DISTINCT FROM page_id) AS other_page_ads
           FROM edges GROUP BY page_id),
files AS (SELECT page_id, count(*) AS files FROM pages GROUP BY page_id)
SELECT f.page_id, files, coalesce(edges, 0) AS edges, coalesce(ads_written, 0) AS ads_written,
       coalesce(edges - ads_written, 0) AS edges_dropped, coalesce(other_page_ads, 0) AS other_page_ads
FROM files f LEFT JOIN counts c ON f.page_id IS NOT DISTINCT FROM c.page_id
