replace(replace('(\d\d\s?|0)\d{3}\s?\d{3}\s?\d{4}', '\d', '\p{Nd}'), '\s', '[\s\v\x{85}\p{Z}]')
