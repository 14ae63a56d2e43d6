-- Each sale's articles, off-plan flag and totals.
WITH listed AS (
    SELECT idmutinvar, libnatmut,
        coalesce(list(artcgi ORDER BY ordarticgi, artcgi) FILTER (artcgi IS NOT NULL), [])
            AS l_artcgi
    FROM sale_table
    LEFT JOIN sale_article_table USING (idmutinvar)
    GROUP BY idmutinvar, libnatmut
)
SELECT idmutinvar, libnatmut, len(l_artcgi) AS nbartcgi, l_artcgi,
    libnatmut IS NOT DISTINCT FROM 'Vente en l''état futur d''achèvement'
        OR list_has_any(l_artcgi, ['1594FQA*2', '257-7-1*2', '296-1-a-*2', '296-1-b-*2']) AS vefa,
    valeurfonc, nbdispo, nblot
FROM listed
JOIN sale_prices USING (idmutinvar)
