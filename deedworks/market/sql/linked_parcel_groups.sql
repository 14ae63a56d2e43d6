-- Lesser parcel ids spread along joint sales until none is left to spread.
WITH RECURSIVE links AS (
    SELECT DISTINCT one.idpar AS source, other.idpar AS target
    FROM sale_parcel_table one
    JOIN sale_parcel_table other USING (idmutinvar)
), labelled (idpar, group_id) USING KEY (idpar) AS (
    SELECT DISTINCT source, source FROM links
    UNION ALL
    SELECT target, min(changed.group_id)
    FROM labelled changed
    JOIN links ON source = changed.idpar
    JOIN recurring.labelled known ON known.idpar = target
    WHERE changed.group_id < known.group_id
    GROUP BY target
), sizes AS (
    SELECT group_id, count(DISTINCT idpar) AS n_parcels, count(DISTINCT idmutinvar) AS n_sales
    FROM labelled
    JOIN sale_parcel_table USING (idpar)
    GROUP BY group_id
)
SELECT idpar, group_id, n_parcels, n_sales FROM labelled JOIN sizes USING (group_id)
