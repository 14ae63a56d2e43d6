-- One row per sale and known article.
SELECT idmutinvar, artcgi, min(place) AS ordarticgi, libartcgi, coddep
FROM article_citations
JOIN tax_articles USING (artcgi)
JOIN sale_heads USING (idmutinvar)
GROUP BY ALL
