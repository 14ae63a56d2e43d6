-- The property type of every sale.
SELECT * FROM built_sale_types UNION ALL SELECT * FROM land_sale_types
