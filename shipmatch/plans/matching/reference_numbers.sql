-- uses: distinct_references
WITH parts AS (
  SELECT parcel_reference1, unnest(regexp_extract(
    trim(split_part(parcel_reference1, '_', 1), ' '),
    '^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$', ['sign', 'whole', 'fraction', 'exponent']))
  FROM distinct_references),
shifted AS (
  SELECT parcel_reference1, sign, rtrim(whole || fraction, '0') AS digits,
         try_cast(coalesce(nullif(exponent, ''), '0') AS INTEGER) + length(whole) - length(digits) AS zeros
  FROM parts WHERE whole || fraction <> '')
SELECT parcel_reference1,
       CASE WHEN digits = '' THEN 0
            WHEN zeros BETWEEN 0 AND 18 THEN try_cast(sign || digits || repeat('0', zeros) AS BIGINT)
       END AS order_number
FROM shifted
