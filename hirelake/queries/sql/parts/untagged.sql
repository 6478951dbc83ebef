replace(replace(replace(replace(regexp_replace($x, '<[^>]+>', ' ', 'g'),
    '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' ')
