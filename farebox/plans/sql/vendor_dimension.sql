-- Distinct vendors of the staged trips with their company names.
SELECT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM (SELECT DISTINCT CAST(VendorID AS INTEGER) AS vendor_id FROM green_trips WHERE VendorID IS NOT NULL
      UNION SELECT DISTINCT CAST(VendorID AS INTEGER) FROM yellow_trips WHERE VendorID IS NOT NULL)
