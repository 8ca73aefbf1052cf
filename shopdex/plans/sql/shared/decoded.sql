-- The value "encoded" with each character entity decoded once.
encoded
    .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
    .replace('&nbsp;', chr(160)).replace('&copy;', '©').replace('&middot;', '·')
    .replace('&amp;', '&')
