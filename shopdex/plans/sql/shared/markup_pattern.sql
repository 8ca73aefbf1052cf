-- A comment, a script or style element, or a tag. One that is not closed runs to the end.
concat(
    '(?s)<!--.*?(?:-->|\z)',
    '|(?i:<script(?:\z|[{{SPACE}}/>].*?(?:</script(?:[{{SPACE}}/][^>]*)?(?:>|\z)|\z)))',
    '|(?i:<style(?:\z|[{{SPACE}}/>].*?(?:</style(?:[{{SPACE}}/][^>]*)?(?:>|\z)|\z)))',
    '|<[A-Za-z/!][^>]*>?'
)
