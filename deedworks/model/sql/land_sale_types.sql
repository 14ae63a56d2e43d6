-- All other sales, by the shares of their land classes.
SELECT idmutinvar,
    CASE
        WHEN d[10] > 0 OR libnatmut = 'Vente terrain à bâtir'
            OR list_has_any(l_artcgi, ['1594D*2', '257-7-1*3', '278 sexies I.1', '691bis', '1594OGA'])
            THEN '21'
        WHEN d[7] + d[9] + list_sum(d[11:13]) = sterr THEN
            CASE sterr WHEN d[9] + d[11] THEN '221' WHEN d[7] THEN '222' WHEN d[12] THEN '223'
                       ELSE '229' END
        WHEN list_sum(d[1:6]) + d[8] <> sterr THEN '20'
        WHEN 100 * d[4] >= 25 * sterr THEN '2311'
        WHEN 100 * d[3] >= 35 * sterr THEN '2312'
        WHEN 100 * list_sum(d[1:2]) >= 40 * sterr THEN '2313'
        WHEN 100 * list_sum(d[1:4]) >= 40 * sterr THEN '2319'
        WHEN 100 * d[5] > 60 * sterr THEN '232'
        WHEN 100 * (d[6] + d[8]) > 60 * sterr THEN '233'
        ELSE '239'
    END AS codtypbien
FROM (SELECT *, l_dcnt AS d FROM sale_land_rollup)
JOIN sale_terms USING (idmutinvar)
ANTI JOIN built_sale_types USING (idmutinvar)
