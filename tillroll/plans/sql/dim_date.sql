-- Calendar dimension of the order dates.
SELECT * FROM dimdate
