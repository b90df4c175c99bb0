"""Jobs that train on labeled accounts to impute missing values or flag suspect ones."""
