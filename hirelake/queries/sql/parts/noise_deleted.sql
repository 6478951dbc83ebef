regexp_replace($x,
    '(^|[^\pL\pN_])(?:remote|hybrid|onsite|contract|usa|us|ny|sf|nyc|(?:part|full).time)([^\pL\pN_]|$)',
    '\1\2', 'gi')
