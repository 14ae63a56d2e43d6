-- Class areas as columns, and the three broad groups.
SELECT idmutinvar, no_disposition, idpar,
    d[1] AS dcnt01, d[2] AS dcnt02, d[3] AS dcnt03, d[4] AS dcnt04, d[5] AS dcnt05, d[6] AS dcnt06,
    d[7] AS dcnt07, d[8] AS dcnt08, d[9] AS dcnt09, d[10] AS dcnt10, d[11] AS dcnt11,
    d[12] AS dcnt12, d[13] AS dcnt13,
    list_sum(d[9:13])::BIGINT AS dcntsol, list_sum(d[1:4])::BIGINT AS dcntagri,
    d[6] + d[7] AS dcntnat
FROM sale_parcel_land
