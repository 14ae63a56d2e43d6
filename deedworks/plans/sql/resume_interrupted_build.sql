-- The totals of an uninterrupted build.
SELECT coddep, count(*) AS n_sales,
    (SELECT count(*) FROM sale_parcel_table WHERE coddep = sales.coddep) AS n_sale_parcels,
    (SELECT count(*) FROM unit_table WHERE coddep = sales.coddep) AS n_units,
    sum(valeurfonc)::DECIMAL(28, 2) AS total_price
FROM priced_sale_heads sales
GROUP BY coddep
