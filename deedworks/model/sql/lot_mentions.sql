-- The mentions of each lot in the first batch that mentions it.
SELECT *
FROM (
    SELECT *, unnest([lot_1, lot_2, lot_3, lot_4, lot_5]) AS nolot,
        unnest([area_1, area_2, area_3, area_4, area_5]) AS scarrez
    FROM lines_with_units
)
WHERE nolot IS NOT NULL
QUALIFY batch = min(batch) OVER (PARTITION BY sale_parcel, nolot)
