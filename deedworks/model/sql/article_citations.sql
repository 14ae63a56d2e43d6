-- The lines that cite an article: at each position of a sale, those of the first batch to fill it.
SELECT idmutinvar, place, artcgi, seq
FROM (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS place,
        unnest([art_cgi_1, art_cgi_2, art_cgi_3, art_cgi_4, art_cgi_5]) AS artcgi
    FROM loaded_lines
)
WHERE artcgi IS NOT NULL
QUALIFY batch = min(batch) OVER (PARTITION BY idmutinvar, place)
