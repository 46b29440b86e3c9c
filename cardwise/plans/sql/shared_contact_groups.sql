, contact_edges AS (
  SELECT ssn, 'p:' || cust_phone AS contact FROM customers WHERE cust_phone IS NOT NULL
  UNION
  SELECT ssn, 'e:' || translate(cust_email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FROM customers
  WHERE cust_email IS NOT NULL
),
linked AS (
  SELECT DISTINCT a.ssn AS src, b.ssn AS dst FROM contact_edges a JOIN contact_edges b USING (contact) WHERE a.ssn <> b.ssn
),
reach(ssn, label) AS (
  SELECT src, src FROM linked
  UNION
  SELECT l.dst, r.label FROM reach r JOIN linked l ON l.src = r.ssn
),
groups AS (SELECT ssn, min(label) AS group_id FROM reach GROUP BY ssn)
SELECT ssn, CAST(group_id AS INTEGER) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
