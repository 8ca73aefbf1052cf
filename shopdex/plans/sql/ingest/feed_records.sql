WITH fields AS MATERIALIZED ({{feed_fields}}),
flattened AS (
    SELECT pull_id, record_no, form, field, false AS in_location, value FROM fields
    UNION ALL
    SELECT pull_id, record_no, form, member.key, true, member.value ->> '$'
    FROM fields, json_each(nested) member
    WHERE field = 'location' AND member.type NOT IN ('OBJECT', 'ARRAY')
),
aliases AS (
    SELECT target, in_location, unnest(names) AS field, generate_subscripts(names, 1) AS turn
    FROM (
        VALUES
            ('name', false, ['name', 'business_name', 'retailer_name', 'dispensary_name']),
            ('street', false, ['address', 'street_address', 'location_address', 'site_address']),
            ('city', false, ['city', 'municipality', 'town']),
            ('state', false, ['state', 'st']),
            ('zip', false, ['zip', 'zipcode', 'postal_code']),
            ('phone', false, ['phone', 'phone_number', 'telephone']),
            ('website', false, ['website', 'website_url', 'url']),
            ('street', true, ['address']), ('city', true, ['city']), ('state', true, ['state']), ('zip', true, ['zip'])
    ) lists(target, in_location, names)
),
resolved AS (
    SELECT
        pull_id, record_no, form,
        list({target: target, text: text} ORDER BY in_location, turn)
            FILTER (lower(text) NOT IN ('', 'nan', 'none')) AS given
    FROM (SELECT *, trim(value, {{BLANKS}}) AS text FROM flattened)
    LEFT JOIN aliases USING (field, in_location)
    GROUP BY ALL
)
SELECT
    pull_id, record_no, form,
    [v.text FOR v IN given IF v.target = 'name'][1] AS name,
    [v.text FOR v IN given IF v.target = 'street'][1] AS street,
    [v.text FOR v IN given IF v.target = 'city'][1] AS city,
    coalesce([v.text FOR v IN given IF v.target = 'state'][1], 'NJ') AS state,
    [v.text FOR v IN given IF v.target = 'zip'][1] AS zip,
    [v.text FOR v IN given IF v.target = 'phone'][1] AS phone,
    [v.text FOR v IN given IF v.target = 'website'][1] AS website
FROM resolved
