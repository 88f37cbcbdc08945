-- Typed staging lines.
SELECT * FROM staging
