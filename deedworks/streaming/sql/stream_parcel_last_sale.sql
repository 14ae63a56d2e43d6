-- Each parcel's two latest dates and last price.
SELECT idpar, count(DISTINCT date_mutation) AS n_dates, max(date_mutation) AS last_date,
    list(DISTINCT date_mutation ORDER BY date_mutation DESC)[2] AS previous_date,
    first(price ORDER BY date_mutation DESC, received_at DESC, file_name DESC, no_ligne) AS last_price
FROM described_lines
WHERE idpar IS NOT NULL
GROUP BY idpar
