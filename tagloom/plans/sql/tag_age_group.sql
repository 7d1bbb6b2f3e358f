SELECT user_id,
       CASE WHEN year(d) BETWEEN 1950 AND 1959 THEN '50后' WHEN year(d) BETWEEN 1960 AND 1969 THEN '60后'
            WHEN year(d) BETWEEN 1970 AND 1979 THEN '70后' WHEN year(d) BETWEEN 1980 AND 1989 THEN '80后'
            WHEN year(d) BETWEEN 1990 AND 1999 THEN '90后' WHEN year(d) BETWEEN 2000 AND 2009 THEN '00后'
            WHEN year(d) BETWEEN 2010 AND 2019 THEN '10后' WHEN year(d) BETWEEN 2020 AND 2029 THEN '20后' END AS age_group
FROM ({{_valid_birthday}})
