-- Customer dimension: first-seen attributes per id, keys in id order.
SELECT customerkey, customerid, customername, segment, region, state, city FROM dimcustomer
