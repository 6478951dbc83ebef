CAST(timezone('UTC', $x) AS DATE)
