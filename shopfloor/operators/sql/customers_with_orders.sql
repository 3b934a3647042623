SELECT p.name, p.email
FROM person p
WHERE p.type = 'customer'
  AND EXISTS (SELECT 1 FROM invoice i WHERE i.person_id = p.id AND i.type = 'order')
