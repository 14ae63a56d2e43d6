-- Where each history leads after a refresh; sales of the replaced departments are lost. Ids are left out.
WITH standing AS (
    SELECT *, linked_coddep IN (SELECT coddep FROM imported_codes WHERE coddep IS NOT NULL) AS lost
    FROM history_links ANTI JOIN imported_codes USING (coddep)
    UNION ALL
    SELECT *, false FROM refreshed_history_links
)
SELECT table_name, coddep, idmutinvar, no_disposition, idpar, unit_file, unit_ligne, direction,
    list_sort(coalesce(list(linked_coddep || '/' || linked_sale) FILTER (NOT lost), [])) AS linked,
    count(*) FILTER (lost) AS n_lost
FROM standing
GROUP BY ALL
