SELECT listing_id, l.phone AS listed_phone, c.phone AS site_phone, c.fetch_id
FROM ({{listings_standardize}}) l
JOIN ({{canonical_urls}}) USING (listing_id)
JOIN ({{site_crawl}}) c ON site = canonical
WHERE phone_ok AND c.phone IS NOT NULL
    AND NOT EXISTS (FROM ({{page_phones}}) p WHERE p.fetch_id = c.fetch_id AND p.phone = l.phone)
