trim(regexp_replace($x, '[\s\pZ\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')
