"""Shop website crawling: pages, phone numbers, redirects, menu platforms and the crawl frontier."""
