WITH contacts AS ({{card_contacts}})
FROM ({{contacts_applied}})
