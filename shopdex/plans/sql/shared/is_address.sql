-- Whether the value "line" looks like an address.
(
    contains(line, 'NJ') AND (
        contains(line, ', NJ')
        OR contains(line, ',') AND regexp_matches(line, '(^|[^\pL\pN_])[0-9]{5}([^\pL\pN_]|\z)')
    )
)
