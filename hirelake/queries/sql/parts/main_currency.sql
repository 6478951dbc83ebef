CASE $x WHEN 'GB' THEN 'GBP' WHEN 'CA' THEN 'CAD' WHEN 'AU' THEN 'AUD' WHEN 'DE' THEN 'EUR'
    WHEN 'IN' THEN 'INR' WHEN 'SG' THEN 'SGD' ELSE 'USD' END
