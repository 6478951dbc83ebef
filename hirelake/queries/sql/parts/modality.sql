CASE WHEN $x ILIKE '%remote%' THEN 'remote' WHEN $x ILIKE '%hybrid%' THEN 'hybrid' ELSE 'onsite' END
