SELECT DISTINCT week, month, quarter, year FROM date_dim WHERE year >= 2022
