-- The contact paths in the order in which they are tried.
FROM (
    VALUES (1, '/contact'), (2, '/contact-us'), (3, '/contactus'), (4, '/locations'),
        (5, '/location'), (6, '/store'), (7, '/stores'), (8, '/about'), (9, '/about-us')
) paths(path_no, contact_path)
