-- Product dimension: first-seen name and classification per id, keys in id order.
SELECT productkey, productid, productname, category, subcategory FROM dimproduct
