-- A phone number in running text.
'(?:\+?1[{{SPACE}}\-.)]*)?\(?[0-9]{3}\)?[{{SPACE}}\-.)]*[0-9]{3}[{{SPACE}}\-.)]*[0-9]{4}'
