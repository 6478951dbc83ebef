-- A match uses up the character after it, so of two adjacent noise words one needs a second pass.
trim({{noise_deleted: {{noise_deleted: $x}}}}, ' ,/-')
