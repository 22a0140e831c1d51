SELECT * FROM {{parsed_rows}} WHERE price IS NULL OR isnan(price) OR price >= 0
