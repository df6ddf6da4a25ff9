SELECT host, visit_number, visit_start, visit_end, requests, page_views, total_size,
       pages[1] AS entry_page, pages[-1] AS exit_page
FROM visits
