trim(list_reduce(
    [
        'avenue ave', 'boulevard blvd', 'court ct', 'drive dr', 'highway hwy', 'lane ln',
        'parkway pkwy', 'place pl', 'road rd', 'route rt', 'street st', 'turnpike tpke',
        'north n', 'east e', 'south s', 'west w'
    ],
    lambda text, pair: regexp_replace(text, '\b' || split_part(pair, ' ', 1) || '\b', split_part(pair, ' ', 2), 'g'),
    regexp_replace(lower(street), '(^|[^\pL\pN_])((suite|ste|unit|apt|floor|bldg)\b\.?|#) ?[\w-]+', '\1', 'g')
).regexp_replace('[^\pL\pN_]+', ' ', 'g'))
