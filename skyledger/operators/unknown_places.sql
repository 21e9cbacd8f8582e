-- History names missing from the place list, with the listed name they match after trim and NFC.
WITH n AS (SELECT province_name, count(*) AS rows FROM observations GROUP BY province_name)
SELECT n.province_name, n.rows, min(l.province_name) AS close_match
FROM n
LEFT JOIN locations l
  ON nfc_normalize(regexp_replace(l.province_name, '^\s+|\s+$', '', 'g'))
   = nfc_normalize(regexp_replace(n.province_name, '^\s+|\s+$', '', 'g'))
WHERE n.province_name NOT IN (SELECT province_name FROM locations)
GROUP BY n.province_name, n.rows
