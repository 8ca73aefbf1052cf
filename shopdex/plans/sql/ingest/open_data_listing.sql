SELECT pull_id, record_no, name, street, city, state, zip, website, phone, feed AS source
FROM ({{feed_records}}) JOIN feed_pulls USING (pull_id)
WHERE name IS NOT NULL AND coalesce(street, city) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pull_id, lower(name), lower(street) ORDER BY record_no) = 1
