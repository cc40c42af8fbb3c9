-- Trip rows that occur more than once verbatim.
SELECT *, count(*) AS n_copies FROM shipping_trips GROUP BY ALL HAVING count(*) >= 2
