{{collapsed: replace(replace({{untagged: $x}}, '&#39;', ''''), '&quot;', '"')}}
